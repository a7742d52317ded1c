"""Time series operations on broker metrics: selection, sums, rates, threshold bands, lag episodes, forecasts and gaps."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import all_of, any_of, bucketize, map_lookup, record
from watchfloor.functions.text import format_map, fill_null
from watchfloor.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
)
from watchfloor.operators.rows import join_salted
from watchfloor.operators.runs import find_runs
from watchfloor.operators.time_ranges import TimeRange

GREEN, ORANGE, RED = "green", "orange", "red"
SERIES_KEY = ("metric", "labels")


@dataclass(frozen=True)
class SeriesSelector:
    """Selects the series of a metric that have the given labels. Additional labels are allowed."""

    metric: str
    labels: Mapping[str, str] = field(default_factory=dict)

    def matches(self) -> Column:
        """Return whether a scraped row belongs to a selected series."""
        has_labels = all_of(
            F.col("labels")[name] == value for name, value in self.labels.items()
        )
        return (F.col("metric") == self.metric) & has_labels


@dataclass(frozen=True)
class ThresholdBands:
    """Colour bands: ``steps`` maps inclusive lower bounds to colours, and ``below`` applies under the lowest bound."""

    steps: Mapping[float, str] = field(default_factory=dict)
    below: str | None = GREEN

    def of(self, value: Column) -> Column:
        """Return the colour of the band that contains ``value``."""
        return bucketize(value, self.steps, self.below).cast("string")


NO_BANDS = ThresholdBands(below=None)


@dataclass(frozen=True)
class Panel:
    """A dashboard panel that sums the selected series per timestamp, optionally grouped by the label ``by``.

    A ``zero_filled`` panel shows 0 at timestamps that have scraped samples but none for the panel's own series.
    """

    name: str
    selector: SeriesSelector
    bands: ThresholdBands = ThresholdBands()
    by: str | None = None
    zero_filled: bool = False


@dataclass(frozen=True)
class Gauge:
    """A dashboard gauge that shows a metric's latest value, multiplied by ``scale``."""

    metric: str
    bands: ThresholdBands = ThresholdBands()
    scale: float = 1


def filter_finite_samples(raw_samples: DataFrame) -> DataFrame:
    """Keep the samples whose value is a finite number."""
    return raw_samples.filter(F.abs("value") < float("inf"))


def deduplicate_samples(raw_samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the largest finite sample per series and timestamp, with ``labels`` as a string in canonical order."""
    grouped = filter_finite_samples(raw_samples).groupBy(
        "metric", format_map("labels").alias("labels"), "ts", *extra_cols
    )
    return grouped.agg(F.max("value").alias("value"))


def select_series(
    raw_samples: DataFrame, selectors: Iterable[SeriesSelector]
) -> DataFrame:
    """Return the finite, deduplicated samples of the selected series."""
    return deduplicate_samples(
        raw_samples.filter(any_of(selector.matches() for selector in selectors))
    )


def panel_values(raw_samples: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Compute every panel's ``value`` and ``band`` per timestamp in a single scan."""

    def build_contribution(panel: Panel) -> Column:
        is_selected = panel.selector.matches()
        return record(
            panel=panel.name if panel.zero_filled else F.when(is_selected, panel.name),
            label=fill_null(F.col("labels")[panel.by]) if panel.by else "",
            value=F.when(is_selected, F.col("value")).otherwise(0.0),
        )

    matches_any_panel = any_of(panel.selector.matches() for panel in panels)
    if any(panel.zero_filled for panel in panels):
        # Unmatched rows only show that a scrape happened. Null their series key so they deduplicate per timestamp.
        raw_samples = raw_samples.withColumns(
            {name: F.when(matches_any_panel, F.col(name)) for name in SERIES_KEY}
        )
    else:
        raw_samples = raw_samples.filter(matches_any_panel)
    label_names = sorted(
        {
            name
            for panel in panels
            for name in (*panel.selector.labels, panel.by)
            if name
        }
    )
    used_labels = record(**{name: F.col("labels")[name] for name in label_names})
    sums = (
        deduplicate_samples(
            raw_samples.withColumn("used_labels", used_labels), "used_labels"
        )
        .withColumn("labels", F.col("used_labels"))
        .select("ts", F.inline(F.array(*map(build_contribution, panels))))
        .dropna(subset="panel")
        .groupBy("panel", "label", "ts")
        .agg(F.sum("value").alias("value"))
    )
    bands = {panel.name: panel.bands.of(F.col("value")) for panel in panels}
    return sums.withColumn("band", map_lookup(F.col("panel"), bands))


def latest_gauges(raw_samples: DataFrame, gauges: Sequence[Gauge]) -> DataFrame:
    """Return the latest sample of each gauge series, regardless of age, with its scaled value and ``band``."""
    metric = F.col("metric")
    scales = {gauge.metric: gauge.scale for gauge in gauges}
    latest = (
        filter_finite_samples(raw_samples.filter(metric.isin(*scales)))
        .groupBy(metric, format_map("labels").alias("labels"))
        .agg(F.max(F.struct("ts", "value")).alias("sample"))
        .select(
            *SERIES_KEY,
            "sample.ts",
            (F.col("sample.value") * map_lookup(metric, scales)).alias("value"),
        )
    )
    bands = {gauge.metric: gauge.bands.of(F.col("value")) for gauge in gauges}
    return latest.withColumn("band", map_lookup(metric, bands))


def counter_rate(samples: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute each counter's per-second rate over a trailing window, without extrapolation.

    The rate is null if the window has fewer than two samples. Any decrease is treated as a counter reset. The increase
    over a window is its last value minus its first, plus the value just before each reset within the window.
    """
    time_range = TimeRange(SERIES_KEY, 1 - window_seconds * MICROS_PER_SECOND, 0)
    slot_window = Window.partitionBy(*SERIES_KEY, "slot").orderBy("at")
    reset_correction = F.when(
        F.col("value") < F.col("previous"), F.col("previous")
    ).otherwise(0.0)
    windowed = (
        time_range.around_each(samples.withColumn("event_time", F.col("ts")))
        .withColumn("previous", F.lag("value").over(slot_window))
        .withColumn("wiped", F.sum(reset_correction).over(slot_window))
        .withColumn("first", time_range.earliest(F.lit(True), "value", "wiped"))
        .filter("is_probe")
    )
    increase = F.expr("(wiped - first.wiped - first.value) + value")
    elapsed = (F.col("at") - F.unix_micros("first.event_time")) / MICROS_PER_SECOND
    return windowed.select(
        *SERIES_KEY, "ts", F.try_divide(increase, elapsed).alias("rate")
    )


def find_lag_episodes(samples: DataFrame, threshold: float = 100) -> DataFrame:
    """Return each series' runs of consecutive samples at or above ``threshold``, with peak lag and recovery time."""
    runs = find_runs(
        samples,
        SERIES_KEY,
        order=["ts", "value"],
        chunk=period_index("ts", HOUR),
        continues=lambda previous, current: (previous["value"] >= threshold)
        == (current["value"] >= threshold),
        peaks=["value"],
    )
    return runs.filter(F.col("peak_value") >= threshold).selectExpr(
        *SERIES_KEY,
        "first.ts AS first_ts",
        "last.ts AS last_ts",
        "length AS samples",
        "peak_value AS peak_lag",
        "following.ts AS recovered_at",
    )


def forecast_growth(samples: DataFrame, horizon_seconds: int = DAY) -> DataFrame:
    """Forecast each series ``horizon_seconds`` ahead by linear regression on the samples since its last decrease."""
    nondecreasing_runs = find_runs(
        samples,
        SERIES_KEY,
        order=["ts", "value"],
        chunk=period_index("ts", HOUR),
        continues=lambda previous, current: current["value"] >= previous["value"],
    )
    latest_run = nondecreasing_runs.groupBy(*SERIES_KEY).agg(
        F.max("first.ts").alias("since"), F.max("last.ts").alias("last_ts")
    )
    # Measure time relative to the latest sample to keep the squared terms small and avoid precision loss.
    relative_seconds = (
        F.unix_micros("ts") - F.unix_micros("last_ts")
    ) / MICROS_PER_SECOND
    slope = F.regr_slope("value", relative_seconds)
    return (
        join_salted(samples, latest_run, SERIES_KEY, spread_by=["ts"])
        .filter("ts >= since")
        .groupBy(*SERIES_KEY, "last_ts")
        .agg(
            F.count("*").alias("samples"),
            slope.alias("bytes_per_second"),
            (
                F.regr_intercept("value", relative_seconds) + slope * horizon_seconds
            ).alias("forecast_bytes"),
        )
    )


def silences(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Find the gaps after each series' sessions of samples, given as ``first_seen`` and ``last_seen``.

    An ongoing gap is measured up to the latest sample of any series. Sessions are more than ``gap_seconds`` apart,
    which bounds the number of sessions per series.
    """
    resumed_at = F.lead("first_seen").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_seen")
    )
    latest_ts = sessions.agg(F.max("last_seen")).scalar()
    gap_micros = F.unix_micros(F.coalesce("resumed_at", latest_ts)) - F.unix_micros(
        "last_seen"
    )
    gaps = sessions.withColumn("resumed_at", resumed_at).filter(
        gap_micros > gap_seconds * MICROS_PER_SECOND
    )
    return gaps.select(
        *SERIES_KEY,
        "last_seen",
        "resumed_at",
        F.floor(gap_micros / MICROS_PER_SECOND).alias("silent_seconds"),
    )
