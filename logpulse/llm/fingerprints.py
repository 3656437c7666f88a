"""Bottom-k fingerprints: the k smallest distinct hashes of a text's word shingles, as a sorted array of longs.

A fingerprint is a deterministic, uniform sample of the shingle set. Fingerprints can therefore be merged into the
fingerprint of the union, or compared to estimate how much two texts overlap (Broder, "On the resemblance
and containment of documents", 1997; Beyer et al., "On synopses for distinct-value estimation", 2007). Estimates are
exact for texts with fewer than k shingles, and have a standard error of about 1/sqrt(k) otherwise. Only built-in
Spark expressions are used. Functions that take fingerprints must be given the same k that was used to build them.

Null, empty or blank text produces an empty fingerprint, and a null fingerprint is treated as empty. Two empty
fingerprints have a Jaccard similarity of 1, and an empty fingerprint is fully contained in any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from logpulse.llm.frames import temp_column_name
from logpulse.llm.text import sanitize_text

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1
_MERGE_SALTS = 256


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's fingerprint, normalising case and whitespace. Text shorter than a shingle forms one shingle."""
    words = array_remove(split(lower(sanitize_text(text)), r"\s+"), "")

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = [
                get(word_hashes, start + offset) for offset in range(shingle_words)
            ]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_words, lit(0)))
        return when(
            size(word_hashes) > 0, transform(starts, hash_shingle_at)
        ).otherwise(array())

    return _bottom_k(
        _evaluate_once(transform(words, lambda word: xxhash64(word)), hash_shingles), k
    )


def with_fingerprints(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `fingerprint` and the `distinct_shingles` estimate to every row, including duplicates, without a shuffle."""
    fingerprinted = documents.withColumn(
        "fingerprint", fingerprint("text", k, shingle_words)
    )
    return fingerprinted.withColumn(
        "distinct_shingles", distinct_shingles(col("fingerprint"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingle sets.

    Merging the chunks of a text gives its exact fingerprint if they overlap by `shingle_words - 1` words.
    """
    return _bottom_k(concat(_empty_if_null(left), _empty_if_null(right)), k)


def merge_fingerprints(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return (keys..., fingerprint) with the merged `fingerprint` of each group, such as a book or a whole source.

    A salted first pass keeps the k smallest hashes per group and salt, so no task processes all of a large group.
    Null keys form their own group.
    """
    hash_col = temp_column_name()
    rank_col = temp_column_name()
    hashes = df.select(*keys, explode_outer("fingerprint").alias(hash_col)).distinct()
    for partition_keys in ([*keys, pmod(hash_col, lit(_MERGE_SALTS))], keys):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(asc_nulls_last(hash_col))
        )
        hashes = hashes.withColumn(rank_col, rank).filter(col(rank_col) <= k)
    return hashes.groupBy(*keys).agg(
        sort_array(collect_list(hash_col)).alias("fingerprint")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets, from 0 to 1."""
    left = _empty_if_null(left)
    right = _empty_if_null(right)
    return _estimate_overlap(array_union(left, right), left, right, k)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`, from 0 to 1.

    Returns null if the reference text is so much larger that no `query` hash falls within its fingerprint's range.
    """
    query = _empty_if_null(query)
    reference = _empty_if_null(reference)
    return _estimate_overlap(query, query, reference, k)


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    sketch = _empty_if_null(sketch)
    return coalesce(
        (k - 1) * float(_MAX_HASH) / get(sketch, k - 1), size(sketch).cast("double")
    )


def fingerprint_to_hex(sketch: Column) -> Column:
    """Encode a fingerprint as a string with sixteen hexadecimal digits per hash."""
    return array_join(
        transform(_empty_if_null(sketch), lambda value: lpad(F.hex(value), 16, "0")), ""
    )


def _estimate_overlap(sample: Column, left: Column, right: Column, k: int) -> Column:
    """Estimate the fraction of `sample` in both sets, using hashes up to the lower k-th hash, where both are complete."""
    threshold = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    sample_size = _evaluate_once(
        threshold, lambda limit: size(F.filter(sample, lambda value: value <= limit))
    )
    return when(size(sample) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(left, right)), sample_size)
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    if k < 2:
        raise ValueError("a fingerprint needs at least two hashes")
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _empty_if_null(sketch: Column) -> Column:
    return coalesce(sketch, array())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]
