"""Test the report jobs on the sample tables against reference SQL and the tokenizer library."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_table, run_sql
from tests.llm.made_up import documents
from tests.llm.test_secret_scan import brute_force_secrets
from watchfloor.llm import definitions, jobs
from watchfloor.llm.__main__ import main
from watchfloor.llm.tables import read_corpus
from watchfloor.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


def encoded(name, texts):
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def test_quality_verdicts_match_reference_sql(spark, sample_dir):
    verdicts = jobs.quality_verdicts(spark, sample_dir).toArrow()

    assert_same_table(
        verdicts.drop_columns(["kept", "rule"]),
        run_sql(sample_dir, definitions.BASE_QUALITY_COUNTS_SQL),
    )
    assert all(
        row["kept"] == (not row["base_failed"] and not row["rule"])
        for row in verdicts.to_pylist()
    )


def test_benchmark_overlaps_match_reference_sql(spark, sample_dir):
    overlaps = jobs.benchmark_overlaps(spark, sample_dir).toArrow()

    assert_same_table(overlaps, run_sql(sample_dir, definitions.BENCHMARK_OVERLAPS_SQL))
    assert any(overlaps["contaminated"].to_pylist())


def test_secret_findings_list_every_match(spark, sample_dir, texts):
    rows = jobs.secret_findings(spark, sample_dir).collect()

    for row in rows:
        matches = brute_force_secrets(texts[row.doc_id], whole_kinds=["assign"])
        base_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in matches
            if kind in ("assign", "access", "hex")
        )
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert row[1:5] == (
            *map(base_spans.count, ("assign", "access", "hex")),
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )
    assert len(rows) == len(texts) and any(row.spans for row in rows)


def test_assignment_is_detected_by_value_and_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials.
    rows = [
        (1, f"😀 Token = '{'a' * 24}'"),
        (2, "password = short"),
        (3, f"Bearer {'x' * 20}"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    findings = sorted(jobs.secret_findings(spark, str(tmp_path)).collect())

    base_spans = "assign:2:35,hex:11:35"
    empty_digest = hashlib.sha256().hexdigest()
    assert findings == [
        (1, 1, 0, 1, hashlib.sha256(base_spans.encode()).hexdigest(), base_spans),
        (2, 0, 0, 0, empty_digest, ""),
        (3, 0, 0, 0, empty_digest, "bearer:7:27"),
    ]


def test_token_budgets_match_tokenizer_counts(spark, sample_dir, texts):
    token_ids = encoded(jobs.COUNTING_TOKENIZER, texts)

    actual = {
        row.doc_id: row[1:4] for row in jobs.token_budgets(spark, sample_dir).collect()
    }

    assert actual == {
        n: (len(text.encode()), len(token_ids[n]), len(token_ids[n]) > 2048)
        for n, text in texts.items()
    }


def test_packed_pieces_preserve_all_tokens_with_low_padding(spark, sample_dir, texts):
    token_ids = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in encoded(jobs.PACKING_TOKENIZER, texts).items()
    }

    rows = jobs.packed_pieces(spark, sample_dir).collect()

    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) < 1.01 * total_tokens / 2048


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.secret_findings])
def test_query_plan_uses_only_built_in_functions(spark, sample_dir, capsys, job):
    job(spark, sample_dir).explain()

    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "NestedLoop",
            "Cartesian",
        )
    )


def test_cli_writes_report(spark, sample_dir, texts, tmp_path):
    main(["token_budgets", sample_dir, f"{tmp_path}/report"])

    assert spark.read.parquet(f"{tmp_path}/report").count() == len(texts)
