"""Near-duplicate detection by banded min-max hashing (LSH), with every match verified on the full shingle sets.

1. Documents with identical shingle sets are collapsed into one representative, regardless of group size.
2. Documents that share an LSH bucket are candidates. They are sorted so that related ones are adjacent, then split
   into blocks of bounded size. Each task compares one block plus the first document of each of its buckets, which
   connects the blocks of a very large cluster.
3. A bucket is resolved if its other documents were in one block or ended up in one component. For the remaining
   buckets, each pair of blocks that could still contain a match is compared in a task, so no candidate is skipped.

Candidate pairs are never materialized, and a task returns at most one edge per document. Only step 3 can scale
superlinearly, for large groups of texts that are similar but below the threshold.

Null texts and texts without words have no shingles and never match. Rows with a null id never match either.
Rows that share an id are treated as one document, which matches if any of their texts does.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    when,
)
from xxhash import xxh3_128_digest

from logpulse.llm.frames import semi_join, anti_join, temp_column_name
from logpulse.llm.minmax_hash import MinMaxHasher
from logpulse.operators.components import connected_components
from logpulse.operators.ordering import SUM, running_totals
from logpulse.workspace import materialize

BLOCK_SHINGLES = 2**18
# Per-document overhead added to the shingle count, which bounds the number of tiny documents in a block.
_ROW_WEIGHT = 128
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


def find_near_duplicates(
    documents: DataFrame,
    hasher: MinMaxHasher = MinMaxHasher(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of `documents`.

    `component_id` is the smallest id in the connected component, and `kept` flags that document. Rows with a null id
    have no component and are kept. `block_shingles` bounds task memory and does not affect the result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, hasher))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    by_sketch = valid_sketches.groupBy(*_SKETCH_TYPE.names)
    distinct_sketches = materialize(
        by_sketch.agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
    )
    representatives = distinct_sketches.filter(col("rows") > 1).select(
        "digest", col("doc_id").alias("original")
    )
    exact_edges = valid_sketches.join(representatives, "digest").select(
        "doc_id", "original"
    )

    members = materialize(_bucket_members(distinct_sketches))
    candidates = materialize(semi_join(texts, members.select("doc_id")).distinct())
    block_assignments = _assign_blocks(
        members.withColumn("component", col("doc_id")), block_shingles
    )
    components = connected_components(
        exact_edges.union(
            _confirm(_build_block_members(block_assignments), candidates, hasher)
        )
    )

    unresolved = materialize(
        _find_unresolved_members(_with_components(block_assignments, components))
    )
    if not unresolved.isEmpty():
        extra_edges = _confirm(
            _block_pairs(_assign_blocks(unresolved, block_shingles)), candidates, hasher
        )
        components = connected_components(components.union(extra_edges))
    return _with_components(sketches, components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by ascending text."""
    id_counts = (
        find_near_duplicates(documents, hasher)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    row_number_col = temp_column_name()
    deduplicated = (
        semi_join(documents, affected_ids.filter("kept").select("doc_id"))
        .withColumn(
            row_number_col,
            row_number().over(
                Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
            ),
        )
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return anti_join(documents, affected_ids.select("doc_id")).union(deduplicated)


def _compute_sketches(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    @arrow_udf("struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>")
    def min_max_sketch(batch: pa.Array) -> pa.Array:
        shingle_sets = (hasher.shingles(text.as_py()) for text in batch)
        return pa.array(
            [
                (len(s), xxh3_128_digest(s.tobytes()), hasher.buckets(s))
                for s in shingle_sets
            ],
            _SKETCH_TYPE,
        )

    return texts.select("doc_id", min_max_sketch("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, n_shingles, first_id) for buckets with more than one document."""
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    return entries.join(
        materialize(buckets.filter(col("size") > 1).drop("size")), "bucket"
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a `block`. Ordering by minimum `first_id`, then component, co-locates related documents."""
    documents = members.groupBy("doc_id", "component").agg(
        F.min("first_id").alias("family"),
        (F.max("n_shingles") + _ROW_WEIGHT).alias("weight"),
    )
    cumulative_weights = running_totals(
        documents, [], ["family", "component", "doc_id"], {"weight": SUM}
    )
    blocks = cumulative_weights.select(
        "doc_id", floor(col("weight") / block_shingles).alias("block")
    )
    return materialize(members.drop("block").join(blocks, "doc_id"))


def _build_block_members(members: DataFrame) -> DataFrame:
    """Build each block's comparison group: its documents plus the first document of each of their buckets."""
    assignments = members.select(
        "block", explode(array("doc_id", "first_id")).alias("doc_id")
    ).distinct()
    return assignments.withColumns(
        {"other_block": col("block"), "component": col("doc_id")}
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain an undetected match.

    Each bucket's first document is excluded because it has already been checked against all the others.
    """
    others = members.filter(col("doc_id") != col("first_id"))
    is_unresolved = (F.min("block") < F.max("block")) & (
        F.min("component") < F.max("component")
    )
    return semi_join(
        others,
        others.groupBy("bucket")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .select("bucket"),
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with every block, including its own, where one of its buckets contains another component."""
    single_component = when(
        F.min("component") == F.max("component"), F.min("component")
    )
    bucket_blocks = materialize(
        members.groupBy("bucket", "block").agg(single_component.alias("sole"))
    )
    other_blocks = bucket_blocks.toDF("bucket", "other_block", "other_sole")
    pairs = bucket_blocks.join(other_blocks, "bucket").filter(
        coalesce(col("sole") != col("other_sole"), lit(True))
    )
    return (
        members.join(pairs, ["bucket", "block"])
        .filter(~col("component").eqNullSafe(col("other_sole")))
        .select(
            least("block", "other_block").alias("block"),
            greatest("block", "other_block").alias("other_block"),
            "doc_id",
            "component",
        )
        .distinct()
    )


def _confirm(seats: DataFrame, texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Compare the documents that `seats` assigns to each (block, other_block) and return edges between components."""

    def link_components(group: pa.Table) -> pa.Table:
        old_ids = group["component"].to_numpy()
        new_ids = hasher.merge_components(
            (text.as_py() for text in group["text"]), old_ids
        )
        return pa.table(
            {
                "component": old_ids[old_ids != new_ids],
                "joins": new_ids[old_ids != new_ids],
            }
        )

    by_block_pair = seats.join(texts, "doc_id").groupBy("block", "other_block")
    return by_block_pair.applyInArrow(link_components, "component bigint, joins bigint")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.drop("component").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))
