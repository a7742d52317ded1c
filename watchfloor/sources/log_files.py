"""Readers that load folders of UTF-8 text logs as ``log_file, line_no, line`` rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchfloor.sources import folders
from watchfloor.sources.tables import build_file_stream_reader
from watchfloor.sources.workspace import materialize

# Split on line feeds only, so that a carriage return injected into a request cannot forge a log line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under the folder, numbering each file's lines from 1.

    Large files are split into blocks that are read in parallel. Each task assigns sequential IDs to its lines, which
    are converted to line numbers using the cumulative line count of the file's blocks.
    """
    folders.require_exists(spark, folder, "Log folder")
    raw_df = spark.read.options(**_TEXT_OPTIONS).text(folder)
    lines = materialize(
        raw_df.select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    block_stats = lines.groupBy("log_file", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("log_file").orderBy("block")
    )
    block_offsets = materialize(
        block_stats.select(
            "log_file", "block", (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    return lines.join(block_offsets, ["log_file", "block"]).selectExpr(
        "log_file", "serial + shift AS line_no", "line"
    )


def stream_log_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from completed log files as they arrive under the folder.

    ``received_at`` is the file's modification time, and ``line_no`` is always null.
    """
    folders.require_exists(spark, folder, "Log folder")
    raw_df = (
        build_file_stream_reader(spark, files_per_batch)
        .options(**_TEXT_OPTIONS)
        .text(folder)
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.make_valid_utf8("value").alias("line"),
    )
