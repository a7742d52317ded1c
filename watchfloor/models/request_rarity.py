"""Rarity scoring for requests, based on how few clients send similar ones.

A path's traits are its site section, shape, extension, words and parameter names; a user agent's are its product and
shape. A trait's rarity is its surprisal in bits: -log2 of the fraction of clients observed with it. Counting distinct
clients rather than requests prevents a scanner from lowering its score by sending more traffic.

Words are scored within their *context* (the section and shape of their path) by the number of clients that requested a
word at least as rare in that context. A new product name therefore scores low, while a new name among a handful of
assets scores high.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import record, total
from watchfloor.functions.text import fill_null
from watchfloor.operators.rows import union_all
from watchfloor.sources.workspace import materialize

_TRAIT_KEY = ["trait", "context", "value"]
_ALL_CLIENTS_TRAIT = "everyone"


def _hash_trait(name: str, context: Column | str, value: Column | str = "") -> Column:
    return record(
        trait=name, context=F.xxhash64(F.lit(context)), value=F.xxhash64(F.lit(value))
    )


def _path_traits(path: Column) -> Column:
    def extract_traits(parsed_path: Column) -> Column:
        words = F.regexp_extract_all(F.lower(parsed_path.place), F.lit(r"\p{L}++"), 0)
        parameters = F.regexp_extract_all(path, F.lit(r"[?&]([^?&=]*+)"))
        return F.concat(
            F.array(
                _hash_trait("path_section", parsed_path.section),
                _hash_trait("path_shape", parsed_path.shape),
            ),
            F.array(
                _hash_trait(
                    "path_extension",
                    F.regexp_extract(parsed_path.place, r"\.[^./]*+\z", 0),
                )
            ),
            F.transform(
                F.array_distinct(words),
                lambda word: _hash_trait("path_name", parsed_path.kind, word),
            ),
            F.transform(
                F.array_distinct(parameters),
                lambda name: _hash_trait("path_parameter", name),
            ),
        )

    section = F.regexp_extract(path, r"\A/*+[^/?]*+", 0)
    shape = F.regexp_replace(path, r"[\p{L}\p{N}]++", "a")
    parsed_path = record(
        place=F.substring_index(path, "?", 1),
        section=section,
        shape=shape,
        kind=F.xxhash64(section, shape),
    )
    return F.transform(F.array(parsed_path), extract_traits)[0]


def _agent_traits(agent: Column) -> Column:
    product = F.regexp_extract(agent, r"\A[^/ ]*+", 0)
    shape = F.regexp_replace(agent, "[0-9]++", "0")
    return F.array(
        _hash_trait("agent_product", product), _hash_trait("agent_shape", shape)
    )


_TRAIT_EXTRACTORS = {"path": _path_traits, "ua": _agent_traits}


def fit_rarity_model(requests: DataFrame) -> DataFrame:
    """Compute the ``clients`` count for each hashed trait, plus one row with the total number of clients."""
    client_traits = [
        requests.select("ip", F.inline(F.array(_hash_trait(_ALL_CLIENTS_TRAIT, ""))))
    ]
    for column, extractor in _TRAIT_EXTRACTORS.items():
        texts = requests.select("ip", fill_null(column).alias("text")).distinct()
        client_traits.append(texts.select("ip", F.inline(extractor(F.col("text")))))
    client_traits = materialize(union_all(client_traits).dropna(subset="ip").distinct())
    trait_counts = materialize(client_traits.groupBy(_TRAIT_KEY).count())

    client_min_counts = (
        client_traits.join(trait_counts, _TRAIT_KEY)
        .groupBy("trait", "context", "ip")
        .agg(F.min("count").alias("count"))
    )
    frequency_key = ["trait", "context", "count"]
    histogram = (
        union_all([client_min_counts, trait_counts])
        .groupBy(frequency_key)
        .agg(F.count("ip").alias("clients"))
    )
    cumulative_window = Window.partitionBy("trait", "context").orderBy("count")
    cumulative_counts = histogram.withColumn(
        "clients", F.sum("clients").over(cumulative_window)
    )
    return materialize(
        trait_counts.join(materialize(cumulative_counts), frequency_key).drop("count")
    )


def score_requests(requests: DataFrame, rarity_model: DataFrame) -> DataFrame:
    """Add ``path_score`` and ``agent_score`` (the surprisal of each one's rarest trait), their sum and ``rarest_trait``.

    Each distinct text is scored once. Scores are materialized so that adaptive query execution can split a skewed join.
    """
    total_clients = (
        rarity_model.filter(F.col("trait") == _ALL_CLIENTS_TRAIT)
        .agg(total("clients"))
        .scalar()
    )
    trait_score = record(
        bits=F.log2((total_clients + 1) / (fill_null("clients", 0) + 1)),
        trait=F.col("trait"),
    )
    scored = requests
    for column, extractor in _TRAIT_EXTRACTORS.items():
        texts = requests.select(fill_null(column).alias("text")).distinct()
        text_traits = texts.select("text", F.inline(extractor(F.col("text")))).join(
            rarity_model, _TRAIT_KEY, "left"
        )
        text_scores = (
            text_traits.withColumn("finding", trait_score)
            .groupBy("text")
            .agg(F.max("finding").alias(f"of_{column}"))
        )
        scored = scored.withColumn("text", fill_null(column)).join(
            materialize(text_scores), "text"
        )
    return scored.selectExpr(
        *requests.columns,
        "of_path.bits AS path_score",
        "of_ua.bits AS agent_score",
        "of_path.bits + of_ua.bits AS score",
        "greatest(of_path, of_ua).trait AS rarest_trait",
    )
