"""Read text files as numbered lines. Large files are read in parallel splits with line order preserved."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split_part,
    url_decode,
)

from logpulse.functions.text import utf8
from logpulse.workspace import materialize


def read_range_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 IP range file as (line_no, line)."""
    return _read_numbered_lines(spark, path).select("line_no", "line")


def read_log_folder(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read log files laid out as LOG_DIR/HOST/FILE as (host, file_name, line_no, line)."""
    return _read_numbered_lines(spark, log_dir).select(
        split_part("file", lit("/"), lit(-2)).alias("host"),
        split_part("file", lit("/"), lit(-1)).alias("file_name"),
        "line_no",
        "line",
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number each file's lines from 1, adding a line's position in its split to the line count of earlier splits."""
    # Row IDs are consecutive within a split but not stable across scans, so materialize them before use.
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("row_id"),
            regexp_replace(utf8(col("value")), r"\r\z", "").alias("line"),
        )
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("piece")
    ) - col("lines")
    split_offsets = (
        lines.groupBy("uri", "piece")
        .agg(count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .select(
            "uri",
            "piece",
            url_decode(replace("uri", lit("+"), lit("%2B"))).alias("file"),
            (preceding_line_count + 1 - col("first_id")).alias("shift"),
        )
    )
    return lines.join(split_offsets, ["uri", "piece"]).withColumn(
        "line_no", col("row_id") + col("shift")
    )
