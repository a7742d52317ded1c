"""End-to-end tests of the five pipeline stages, with one input case per stage. The credential is fake."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import (
    documents,
    replace_words,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from watchfloor.llm.jobs import PACKING_TOKENIZER
from watchfloor.llm.tables import read_corpus, store
from watchfloor.llm.tokenizing import tokenizer_path

BENCHMARK_ITEM = generate_text(99, 15)


def write_tables(spark, data_dir, rows):
    labels = [(doc_id, int(doc_id >= 10)) for doc_id in range(30)]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        *((i, generate_text(i, 200)) for i in range(10, 30)),
        (30, generate_text(30, 20_000)),
        (None, generate_text(31, 40)),
    ]
    low_quality = [
        *((i, generate_text(i, 200).upper()) for i in range(10)),
        (40, None),
        (41, ""),
    ]
    duplicates = [
        clean[0],
        (42, generate_text(10, 200)),
        (43, replace_words(generate_text(11, 200), 100)),
    ]
    contaminated_row = (44, f"{generate_text(44, 200)} {BENCHMARK_ITEM}")
    secret_row = (45, f"{generate_text(45, 200)} password=made-up")
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, contaminated_row, secret_row],
    )

    docs_df = source_df = read_corpus(spark, data_dir, "documents")
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, [len(low_quality), len(duplicates), 1, 0], strict=False
    ):
        input_count = docs_df.count()
        docs_df = store(stage(spark, docs_df, data_dir))
        assert (docs_df.dtypes, docs_df.count()) == (
            source_df.dtypes,
            input_count - expected_dropped,
        )
    token_ids_by_doc = {}
    for chunk in (
        corpus_pipeline.pack(spark, docs_df, data_dir).orderBy("piece").collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    decoded = [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert normalize_rows(decoded) == normalize_rows(
        [*clean, (45, f"{generate_text(45, 200)} password=[REDACTED]")]
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
