"""A classifier that labels SQL statements as normal or as an attack scenario."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.logic import map_lookup
from watchfloor.functions.sql_text import fingerprint
from watchfloor.functions.text import WORD_CHARS
from watchfloor.operators.rows import union_all, with_columns_evaluated_once
from watchfloor.settings import DATABASE_RULES, DatabaseRules
from watchfloor.sources.workspace import materialize

NUM_HASHED_FEATURES = 1 << 13
LABELS_PER_REGRESSION = 64
# Labels with fewer examples than this are down-weighted, since they may just be typos.
FULL_WEIGHT_EXAMPLES = 30

_PREDICTION_SCHEMA = "struct<confidence: double, predicted: string>"


@dataclass(frozen=True)
class ScenarioModel:
    """Multinomial logistic regression on a statement's hashed fingerprint, tokens, result size and duration.

    Each regression covers one chunk of labels plus an "other" class, so its size does not grow with the label count.
    """

    regressions: tuple[LogisticRegressionModel, ...]
    labels: tuple[str, ...]
    administrators: tuple[str, ...]

    @classmethod
    def train(
        cls, statements: DataFrame, rules: DatabaseRules = DATABASE_RULES
    ) -> "ScenarioModel | None":
        """Fit on the statements that have a ``scenario`` label. Return None if there are none.

        Statements with identical features are aggregated first, so the optimiser iterates over distinct examples
        rather than the full history. Class weights are balanced so that rare attacks are not ignored.
        """
        labelled = _with_statement_attributes(
            statements.dropna(subset="scenario"), rules.administrators
        )
        examples = materialize(labelled.groupBy("shape", "facts", "scenario").count())
        label_counts = materialize(
            examples.groupBy("scenario").agg(F.sum("count").alias("size"))
        )
        labels = tuple(sorted(row.scenario for row in label_counts.collect()))
        weight = F.col("count") / F.greatest("size", F.lit(FULL_WEIGHT_EXAMPLES))
        training_data = _with_features(
            materialize(
                examples.join(label_counts, "scenario").withColumn("weight", weight)
            )
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=0.003,
            standardization=False,
            maxIter=40,
            tol=1e-3,
        )

        def fit_chunk(label_chunk: Sequence[str]) -> LogisticRegressionModel:
            label_indices = {
                name: float(index) for index, name in enumerate(label_chunk)
            }
            return estimator.fit(
                training_data.withColumn(
                    "label",
                    map_lookup(
                        F.col("scenario"), label_indices, float(len(label_chunk))
                    ),
                )
            )

        return (
            cls(
                tuple(map(fit_chunk, _chunk_labels(labels))),
                labels,
                rules.administrators,
            )
            if labels
            else None
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        for index, regression in enumerate(self.regressions):
            regression.save(f"{folder}/regression-{index}")
        vocabulary = {"labels": self.labels, "administrators": self.administrators}
        columns = [
            F.lit(list(values)).cast("array<string>").alias(name)
            for name, values in vocabulary.items()
        ]
        spark.range(1, numPartitions=1).select(columns).write.parquet(
            f"{folder}/vocabulary"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ScenarioModel":
        """Load a saved model."""
        schema = "labels array<string>, administrators array<string>"
        labels, administrators = (
            spark.read.schema(schema).parquet(f"{folder}/vocabulary").first()
        )
        paths = (
            f"{folder}/regression-{index}"
            for index in range(len(_chunk_labels(labels)))
        )
        return cls(
            tuple(map(LogisticRegressionModel.load, paths)),
            tuple(labels),
            tuple(administrators),
        )

    def predict(
        self, statements: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return the statements' distinct ``passthrough_columns`` with the ``predicted`` label and its ``confidence``.

        Inference runs once per distinct feature combination, and the predictions are joined back.
        """
        feature_key = ["shape", "facts"]
        enriched = materialize(
            _with_statement_attributes(statements, self.administrators)
            .select(*passthrough_columns, *feature_key)
            .distinct()
        )
        distinct_features = _with_features(
            materialize(enriched.select(feature_key).distinct())
        )

        def predict_chunk(
            regression: LogisticRegressionModel, label_chunk: Sequence[str]
        ) -> DataFrame:
            probabilities = F.slice(vector_to_array("probability"), 1, len(label_chunk))
            scored_labels = F.zip_with(
                probabilities,
                F.lit(list(label_chunk)),
                lambda prob, label: F.struct(F.round(prob, 4), label),
            )
            return regression.transform(distinct_features).select(
                *feature_key,
                F.array_max(scored_labels).cast(_PREDICTION_SCHEMA).alias("verdict"),
            )

        candidates = union_all(
            map(predict_chunk, self.regressions, _chunk_labels(self.labels))
        )
        predictions = materialize(
            candidates.groupBy(feature_key).agg(F.max("verdict").alias("verdict"))
        )
        return enriched.join(predictions, feature_key).select(
            *passthrough_columns, "verdict.predicted", "verdict.confidence"
        )


def recall_per_label(predictions: DataFrame) -> DataFrame:
    """Compute the number of ``statements`` and the ``recall`` for each true label."""
    return (
        predictions.dropna(subset="scenario")
        .groupBy("scenario")
        .agg(
            F.count("*").alias("statements"),
            F.expr("avg(int(predicted = scenario)) AS recall"),
        )
    )


def _chunk_labels(labels: Sequence[str]) -> list[Sequence[str]]:
    return [
        labels[start : start + LABELS_PER_REGRESSION]
        for start in range(0, len(labels), LABELS_PER_REGRESSION)
    ]


def _with_statement_attributes(
    statements: DataFrame, administrators: tuple[str, ...]
) -> DataFrame:
    """Add each statement's fingerprint (``shape``) and coarse categorical features (``facts``).

    Account names are excluded from the features because attacks use ordinary accounts.
    """

    def bucketize_log_scale(column: str) -> Column:
        return _prefix_with_tag(column, F.ceil(F.log(4.0, F.col(column) + 1.0)))

    admin_feature = _prefix_with_tag(
        "administrator", F.col("user_db").isin(*administrators)
    )
    categorical_features = F.array(
        admin_feature,
        bucketize_log_scale("rows_returned"),
        bucketize_log_scale("duration_ms"),
    )
    return with_columns_evaluated_once(
        statements, shape=fingerprint(F.lower("query_text")), facts=categorical_features
    )


def _with_features(statements: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all("shape", F.lit(f"[{WORD_CHARS}]+|[^ ]"), 0)
    bigrams = F.regexp_extract_all("shape", F.lit("(?<![^ ])(?=([^ ]++ [^ ]++))"), 1)
    terms = F.concat(
        tokens, bigrams, "facts", F.array(_prefix_with_tag("shape", F.col("shape")))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(statements.withColumn("terms", terms))


def _prefix_with_tag(tag: str, value: Column) -> Column:
    return F.concat_ws(":", F.lit(tag), value)
