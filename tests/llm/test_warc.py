"""Test WARC round trips and parsing of records from other crawlers. All captures are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import normalize_rows, with_conflicting_columns
from watchfloor.llm.captures import assemble_captures, resolve_revisits
from watchfloor.llm.warc import read_records, extract_warc_field, write_archives

CAPTURE_SCHEMA = (
    "capture_id long, url string, captured_at timestamp, request_head string, response_head string, payload binary, "
    "metadata map<string, string>"
)
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def capture(capture_id, payload, url="http://a.example/"):
    return (
        capture_id,
        url,
        NOON,
        f"GET /{capture_id} HTTP/1.1",
        "HTTP/1.1 200 OK",
        payload,
        {"number": str(capture_id)},
    )


def record(kind, name, *concurrent_ids, block=b"x"):
    fields = [
        f"warc-type: {kind}",
        *[f"WARC-Record-ID: <{name}>"] * bool(name),
        f"Content-Length:\r\n {len(block)}",
    ]
    fields += [f"WARC-Concurrent-To: <{record_id}>" for record_id in concurrent_ids]
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def round_trip_warc(spark, output_dir, rows, **options):
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, CAPTURE_SCHEMA)),
        f"{output_dir}/new",
        **options,
    )
    return read_records(spark, f"{output_dir}/new")


def test_round_trip_preserves_captures(spark, tmp_path):
    payloads = [
        b"same",
        b"same",
        None,
        b"",
        random.Random(1).randbytes(5000),
        record("response", "quoted") * 2,
    ]
    payloads += [b"\r\n\r\n\0", b"long WARC/1. " * 200_000, b"same"]
    rows = [capture(i, payload) for i, payload in enumerate(payloads)]

    captures_df = resolve_revisits(
        assemble_captures(
            with_conflicting_columns(round_trip_warc(spark, tmp_path, rows + rows[:2]))
        )
    )

    id_columns = (
        extract_warc_field(F.get(metadata_col, 0).block, "Number").cast("int")
        for metadata_col in ("metadata", "original_metadata")
    )
    actual = captures_df.select(
        *id_columns, "request.http_head", "response.payload", "response.payload_digest"
    ).collect()
    original_ids = {1: 0, 3: 2, 8: 0}
    digests = [
        base64.b32encode(hashlib.sha1(payload or b"").digest()) for payload in payloads
    ]
    assert normalize_rows(actual) == normalize_rows(
        [
            (
                i,
                original_ids.get(i),
                f"GET /{i} HTTP/1.1",
                payload or b"",
                digests[i].decode(),
            )
            for i, payload in enumerate(payloads)
        ]
    )
    assert captures_df.filter(F.col("captured_at") == NOON).count() == len(payloads)


def test_each_record_is_a_gzip_member_with_correct_content_length(spark, tmp_path):
    round_trip_warc(spark, tmp_path, [capture(1, b"page")])
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("new/*.warc.gz"))
    record_types = []

    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        fields = dict(line.split(": ") for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and len(block) == int(fields["Content-Length"]) + 4
        )
        assert fields["WARC-Date"] == "2025-03-01T12:00:00Z"
        remaining = decompressor.unused_data
        record_types = [*record_types, fields["WARC-Type"]]

    assert record_types == ["request", "response", "metadata"]


def test_handles_nulls_malicious_urls_and_small_payloads(spark, tmp_path):
    rows = [
        (None,) * 7,
        capture(1, b"", "http://a.example/WARC/1.1\r\nWARC-Type: x"),
        capture(2, b"", "x:WARC/1.1"),
    ]

    captures_df = assemble_captures(
        round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=1)
    )

    urls = [
        "about:blank",
        "http://a.example/WARC/1.1%0D%0AWARC-Type:%20x",
        "x:WARC/1.1",
    ]
    assert sorted(captures_df.select("url", "response.record_type").collect()) == [
        (url, "response") for url in urls
    ]


def test_resolves_concurrent_to_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    records_a = [
        record("warcinfo", "i"),
        record("request", "q1", "r1"),
        record("response", "r2", "q2", "gone"),
    ]
    records_a += [
        record("metadata", "m3", "q3"),
        record("metadata", "tie", "r2", "r1"),
        b"made-up junk WARC/1.0\r\nx\r\n",
    ]
    records_a += [record("metadata", "alone"), record("metadata", "m2", "q2")]
    records_b = [
        record("request", "q2"),
        record("response", "r1"),
        record("request", "q3"),
        record("request", "q9", "r1"),
    ]
    records_b += [
        record("response", None),
        record("response", "cut", block=b"deliberately cut short")[:-10],
    ]
    for name, records in {"a": records_a, "b": records_b}.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))

    captures_df = assemble_captures(read_records(spark, str(tmp_path)))

    rows = captures_df.select(
        "capture_id", "request.record_id", "response.complete", "metadata.record_id"
    ).collect()
    assert len(rows) == 6
    assert normalize_rows(
        [row for row in rows if row.capture_id.startswith("<")]
    ) == normalize_rows(
        [
            ("<r1>", "<q1>", True, ["<tie>"]),
            ("<r2>", "<q2>", True, ["<m2>"]),
            ("<q3>", "<q3>", None, ["<m3>"]),
            ("<alone>", None, None, ["<alone>"]),
            ("<cut>", None, False, []),
        ]
    )


def test_skips_record_with_invalid_content_length(spark, tmp_path):
    malformed_record = record("response", "forged").replace(
        b"\r\n 1\r\n", b" " + b"9" * 5000 + b"\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(malformed_record + record("response", "sound"))
    )

    assert [row.record_id for row in read_records(spark, str(tmp_path)).collect()] == [
        "<sound>"
    ]


def test_truncated_archive_raises_with_filename_unless_salvage_enabled(spark, tmp_path):
    members = [
        gzip.compress(
            record("response", name, block=random.Random(name).randbytes(9000))
        )
        for name in "abc"
    ]
    # Deliberately truncate the last gzip member.
    (tmp_path / "broken.warc.gz").write_bytes(b"".join(members)[:-3000])

    with pytest.raises(Exception, match="broken.warc.gz"):
        read_records(spark, str(tmp_path)).collect()
    assert [
        row.record_id
        for row in read_records(spark, str(tmp_path), salvage=True).collect()
    ] == ["<a>", "<b>"]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert resolve_revisits(
        assemble_captures(round_trip_warc(spark, tmp_path, []))
    ).isEmpty()
