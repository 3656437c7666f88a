"""Load the IP range file and resolve overlapping ranges.

Where ranges overlap, the lowest line number takes precedence. Pairwise comparison would be quadratic for heavily
nested ranges, so each range is decomposed into a few aligned blocks (CIDR prefixes). An address belongs to only
33 such blocks, which turns the containment check into an equi-join. Blocks are numbered like a binary heap:
block 1 is the whole address space, and block n splits into 2n and 2n+1.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    split,
    stack,
    struct,
    when,
)

from logpulse.functions.addresses import ADDRESS_BITS, MAX_ADDRESS, format_ipv4
from logpulse.functions.text import to_integer
from logpulse.operators.columns import with_column_once
from logpulse.operators.ordering import with_next
from logpulse.workspace import materialize

# The country whose addresses are geolocated by province, and the labels that replace '*' in the file.
HOME_COUNTRY = "中国"
UNKNOWN_COUNTRY = "unknown_country"
UNKNOWN_PROVINCE = "unknown_proc"

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
_FIRST_SINGLE_ADDRESS_BLOCK = 2**ADDRESS_BITS
# Sort within regions of this many address bits to avoid a global sort.
_REGION_BITS = 20
_MAX_TASKS = 64


def load_ip_ranges(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Parse (line_no, line) rows into labelled ranges, dropping malformed lines."""
    return label_ranges(parse_range_lines(lines), home_country)


def parse_range_lines(lines: DataFrame) -> DataFrame:
    """Return (line_no, ip_begin, ip_end, country, province) for lines with at least five fields and integer bounds."""
    fields = split(btrim("line", lit(_CONTROLS_AND_SPACE)), " ")
    values = struct(
        to_integer(get(fields, 0), "bigint", padded=False).alias("ip_begin"),
        to_integer(get(fields, 1), "bigint", padded=False).alias("ip_end"),
        get(fields, 2).alias("country"),
        get(fields, 4).alias("province"),
    )
    return (
        with_column_once(lines, "values", values).select("line_no", "values.*").dropna()
    )


def label_ranges(ranges: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Replace '*' placeholders, and add `location` (province if domestic, otherwise country) and `is_foreign`."""
    is_foreign = col("country") != home_country
    return (
        ranges.replace("*", UNKNOWN_COUNTRY, "country")
        .replace("*", UNKNOWN_PROVINCE, "province")
        .withColumn(
            "location", when(is_foreign, col("country")).otherwise(col("province"))
        )
        .withColumn("is_foreign", is_foreign)
    )


def decode_ips(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Format numeric IPs as dotted-decimal strings. `columns` maps each input column to its output column."""
    return df.withColumns(
        {
            output_col: format_ipv4(col(input_col))
            for input_col, output_col in columns.items()
        }
    )


def resolve_range_overlaps(ranges: DataFrame) -> DataFrame:
    """Split the ranges into disjoint segments: (ip_begin, ip_end, line_no, location, is_foreign).

    The last three columns come from the highest-precedence range covering the segment. Every range starts and ends
    on a segment boundary.
    """
    ranges = _clip_to_address_space(ranges)
    spark = ranges.sparkSession
    region_starts = spark.range(0, MAX_ADDRESS, 2**_REGION_BITS, 1)
    # Fix the partition count, since the input is small but expensive to process. Later steps reuse this partitioning.
    boundaries = (
        ranges.select(explode(array("ip_begin", col("ip_end") + 1)).alias("ip_begin"))
        .filter(col("ip_begin") <= MAX_ADDRESS)
        .union(region_starts)
        .withColumn("region", shiftright("ip_begin", _REGION_BITS))
        .repartition(min(spark.sparkContext.defaultParallelism, _MAX_TASKS), "region")
        .distinct()
    )
    first_line_per_block = (
        _split_into_blocks(ranges)
        .groupBy("block")
        .agg(F.min("line_no").alias("line_no"))
    )
    next_boundary = lead("ip_begin").over(
        Window.partitionBy("region").orderBy("ip_begin")
    )
    region_end = col("ip_begin").bitwiseOR(2**_REGION_BITS - 1)
    return (
        _explode_containing_blocks(boundaries, "ip_begin")
        .join(first_line_per_block, "block", "left")
        .groupBy("region", "ip_begin")
        .agg(F.min("line_no").alias("line_no"))
        .withColumn("ip_end", coalesce(next_boundary - 1, region_end))
        .join(ranges.select("line_no", "location", "is_foreign"), "line_no")
        .select("ip_begin", "ip_end", "line_no", "location", "is_foreign")
    )


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Resolve overlaps and merge adjacent segments with the same location into (ip_begin, ip_end, location)."""
    # For adjacent segments with the same location, the end of the first (-1) cancels the start of the second (+1).
    boundaries = (
        resolve_range_overlaps(ranges)
        .select(
            "location",
            stack(lit(2), "ip_begin", lit(1), col("ip_end") + 1, lit(-1)).alias(
                "at", "step"
            ),
        )
        .groupBy("location", "at")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    return (
        with_next(boundaries, ["location"], ["at"], ["at"])
        .filter(col("step") == 1)
        .select(
            col("at").alias("ip_begin"),
            (col("next.at") - 1).alias("ip_end"),
            "location",
        )
    )


def shadowed_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges that are partly or fully overridden by earlier lines.

    `addresses` is the range size, `shadowed` counts its overridden addresses, and `conflicting` counts those that
    resolve to a different location. `first_winner` is the earliest overriding line.
    """
    ranges = materialize(_clip_to_address_space(ranges))
    range_blocks = _split_into_blocks(ranges)
    resolved_counts = (
        _explode_containing_blocks(resolve_range_overlaps(ranges), "ip_begin")
        .join(range_blocks.select("block").distinct(), "block", "left_semi")
        .groupBy("block", "line_no", "location")
        .agg(F.sum(_size()).alias("kept"))
    )
    resolved_counts = materialize(resolved_counts)
    location_counts = resolved_counts.groupBy("block", "location").agg(
        F.sum("kept").alias("agreeing")
    )
    first_line_per_block = resolved_counts.groupBy("block").agg(
        F.min("line_no").alias("first_winner")
    )

    def count_addresses_excluding(count_col: str) -> Column:
        return col("addresses") - coalesce(F.sum(count_col), lit(0))

    return (
        range_blocks.withColumn("addresses", _size())
        .join(resolved_counts, ["block", "line_no", "location"], "left")
        .join(location_counts, ["block", "location"], "left")
        .join(first_line_per_block, "block", "left")
        .groupBy("line_no", "location", "addresses")
        .agg(
            count_addresses_excluding("kept").alias("shadowed"),
            count_addresses_excluding("agreeing").alias("conflicting"),
            F.min("first_winner").alias("first_winner"),
        )
        .filter(col("shadowed") > 0)
    )


def _size() -> Column:
    return col("ip_end") - col("ip_begin") + 1


def _clip_to_address_space(ranges: DataFrame) -> DataFrame:
    """Clip ranges to the IPv4 address space and drop any that end up empty."""
    clipped = {
        "ip_begin": greatest("ip_begin", lit(0)),
        "ip_end": least("ip_end", lit(MAX_ADDRESS)),
    }
    return ranges.withColumns(clipped).filter(col("ip_begin") <= col("ip_end"))


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", explode(sequence(lit(0), lit(ADDRESS_BITS))))


def _block_id(address: Column) -> Column:
    """Return the id of the block of 2^level addresses that contains `address`."""
    return call_function(
        "shiftright", address + _FIRST_SINGLE_ADDRESS_BLOCK, col("level")
    )


def _explode_containing_blocks(df: DataFrame, address_col: str) -> DataFrame:
    """Explode each row into one row per `block` that contains its address."""
    return (
        _explode_levels(df)
        .withColumn("block", _block_id(col(address_col)))
        .drop("level")
    )


def _split_into_blocks(ranges: DataFrame) -> DataFrame:
    """Return one row per `block` that is fully contained in the range while its parent block is not."""
    first_block = _block_id(col("ip_begin") - 1) + 1
    last_block = _block_id(col("ip_end") + 1) - 1
    unpaired_blocks = array(
        when(first_block % 2 == 1, first_block), when(last_block % 2 == 0, last_block)
    )
    return (
        _explode_levels(ranges)
        .filter(first_block <= last_block)
        .withColumn("block", explode(unpaired_blocks))
        .filter(col("block").isNotNull())
        .drop("level")
    )
