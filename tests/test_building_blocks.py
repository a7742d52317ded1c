"""Test the generic operators against sequential Python reference implementations."""

import statistics
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, make_df, values
from watchfloor.operators import graphs, ordering
from watchfloor.operators.coverage import range_coverage
from watchfloor.operators.rows import prefilter_by_keys
from watchfloor.operators.runs import find_runs
from watchfloor.operators.suppression import notifications
from watchfloor.operators.time_ranges import TimeRange


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
def test_runs_do_not_depend_on_chunk_boundaries(spark, chunk_size):
    rng = Random(1)
    rows = [
        (key, n, rng.randrange(9))
        for key in ("a", "b", None)
        for n in range(150)
        if rng.random() < 0.8
    ]
    expected = []
    for key in (None, "a", "b"):
        runs = []
        for _, n, amount in (row for row in rows if row[0] == key):
            if not runs or runs[-1][-1][0] != n - 1:
                runs.append([])
            runs[-1].append((n, amount))
        for run, next_start in zip(
            runs, [next_run[0][0] for next_run in runs[1:]] + [None], strict=True
        ):
            amounts = [amount for _, amount in run]
            expected.append(
                (
                    key,
                    run[0][0],
                    run[-1][0],
                    next_start,
                    len(run),
                    sum(amounts),
                    max(amounts),
                )
            )

    runs_df = find_runs(
        make_df(spark, "key string, n int, amount int", rows),
        keys=["key"],
        order=["n"],
        chunk=F.floor(F.col("n") / chunk_size),
        continues=lambda previous, current: current.n == previous.n + 1,
        sums=["amount"],
        peaks=["amount"],
    )
    bounds_df = runs_df.withColumns(
        {name: F.col(name).n for name in ("first", "last", "following")}
    )
    assert values(bounds_df) == expected


@pytest.mark.parametrize(("start", "end"), [(-5, -1), (-3, 3), (1, 4)])
def test_time_range_matches_a_range_join(spark, start, end):
    rng = Random(2)
    points = [
        (rng.choice("ab"), rng.randrange(-80, 80), rng.randrange(5)) for _ in range(90)
    ]
    probes = [(key, second) for key in "abc" for second in range(-90, 90)]
    expected = []
    for key, second in probes:
        in_range = [
            (time, amount)
            for point_key, time, amount in points
            if point_key == key and start <= time - second <= end
        ]
        earliest = min((at(time) for time, _ in in_range), default=None)
        latest = max((at(time) for time, _ in in_range if time <= second), default=None)
        expected.append(
            (key, at(second), sum(amount for _, amount in in_range), earliest, latest)
        )

    time_range = TimeRange(("key",), start * 10**6, end * 10**6)
    timeline_df = time_range.interleave(
        make_df(
            spark,
            "key string, event_time timestamp",
            [(key, at(second)) for key, second in probes],
        ),
        make_df(
            spark,
            "key string, event_time timestamp, amount int",
            [(key, at(t), n) for key, t, n in points],
        ),
    )
    is_point = ~F.col("is_probe")
    measures = {
        "total": time_range.total("amount"),
        "earliest": time_range.earliest(is_point).event_time,
        "latest": time_range.latest(is_point).event_time,
    }
    assert (
        values(
            timeline_df.withColumns(measures).filter("is_probe"),
            "key",
            "event_time",
            *measures,
        )
        == expected
    )


def test_positions_and_running_totals_span_range_partitions(spark, many_partitions):
    numbers = Random(3).sample(range(-500, 500), 400)
    df = make_df(spark, "n int", [(n,) for n in numbers])

    assert values(ordering.with_position(df, [F.desc("n")]), "position", "n") == [
        *enumerate(sorted(numbers, reverse=True))
    ]
    totals_df = ordering.with_running_totals(df, ["n"], {"so_far": F.col("n")})
    assert values(totals_df) == [
        *zip(sorted(numbers), accumulate(sorted(numbers)), strict=True)
    ]


@pytest.mark.parametrize(
    "numbers", [[], [4], [1, 2], [1, 1, 1, 9], [5, 1, 3, 3, 8, 8], [-2, 7, 7, 1, 0]]
)
def test_median_is_exact(spark, many_partitions, numbers):
    df = make_df(spark, "n int", [(n,) for n in [*numbers, None]])
    assert ordering.exact_median(df, F.col("n")) == (
        statistics.median(numbers) if numbers else None
    )


@pytest.mark.parametrize("top_level", [2, 16])
def test_range_coverage_matches_a_nested_loop_join(spark, many_partitions, top_level):
    rng = Random(4)
    rows = [
        (n, rng.choice([f"{rng.randrange(400):03}"] * 9 + [None])) for n in range(300)
    ]
    range_specs = [
        (rng.choice("abcd"), rng.randrange(380), rng.choice([-5, 0, 3, 9, 120]))
        for _ in range(40)
    ]
    ranges = [
        (
            owner,
            f"{low:03}",
            f"{low + width:03}",
            rng.randrange(1, 4),
            at(rng.randrange(99)),
        )
        for owner, low, width in sorted(set(range_specs))
    ]
    expected = []
    for row_id, key in rows:
        if matching_ranges := [
            span for span in ranges if key is not None and span[1] <= key <= span[2]
        ]:
            owners, _, _, reads, times = zip(*matching_ranges, strict=True)
            expected.append((row_id, sum(reads), len(set(owners)), min(times)))

    coverage_df = range_coverage(
        make_df(spark, "id int, key string", rows),
        make_df(
            spark,
            "owner string, low string, high string, reads bigint, first_read timestamp",
            ranges,
        ),
        top_level,
    )
    assert values(coverage_df) == expected


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in range(500, 600)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]

    components = dict(
        values(
            graphs.connected_components(
                graphs.to_undirected(make_df(spark, "source int, target int", edges))
            )
        )
    )

    assert components == {8: 8, 9: 8} | dict.fromkeys(chain, 100) | dict.fromkeys(
        [*range(500, 600), 999], 500
    )


def test_salting_hub_nodes_does_not_change_pagerank(spark, many_partitions):
    edges = [("hub", str(spoke)) for spoke in range(12)] + [
        ("0", "hub"),
        ("0", "1"),
        ("2", "3"),
    ]
    edges_df = make_df(spark, "source string, target string", edges)
    nodes_df = edges_df.selectExpr(
        "target AS node", "double(target = 'hub') AS start"
    ).distinct()

    unsalted_scores, salted_scores = (
        dict(
            values(
                graphs.personalized_pagerank(
                    nodes_df, edges_df, 0.85, 3, edges_per_bucket
                ),
                "node",
                "score",
            )
        )
        for edges_per_bucket in (100, 2)
    )

    assert salted_scores == pytest.approx(unsalted_scores)
    assert sum(salted_scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("pause", [1, 7, 60])
def test_notifications_match_sequential_suppression(spark, pause):
    rng = Random(6)
    sizes = {"dense": 1500, "lone": 1, "sparse": 150}
    groups = {
        name: sorted(rng.sample(range(-2000, 4000), size))
        for name, size in sizes.items()
    }
    rows = [
        (name, offset / 2, 1 + offset % 3)
        for name, half_seconds in groups.items()
        for offset in half_seconds
    ]
    expected = []
    for name, second, event_count in rows:
        if not expected or expected[-1][0] != name or second >= expected[-1][1] + pause:
            expected.append([name, second, 0])
        expected[-1][2] += event_count

    df = make_df(
        spark,
        "name string, received_at timestamp, events bigint",
        [(g, at(t), n) for g, t, n in rows],
    )
    assert values(notifications(df, ["name"], pause)) == [
        (name, at(second), n) for name, second, n in expected
    ]


def test_prefilter_keeps_all_rows_when_keys_exceed_broadcast_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)

    assert values(prefilter_by_keys(df, keys_df, "id", max_keys=3)) == [0, 1, 2]
    assert values(prefilter_by_keys(df, keys_df, "id", max_keys=2)) == list(range(10))
