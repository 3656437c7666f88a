"""Benchmark decontamination: find training documents that overlap with test items using a positional inverted index.

A benchmark is a DataFrame (item_id, text). Each n-gram of `window` words in an item is searched as a phrase, and a
shorter item is searched as a single phrase. See `postings` for tokenisation and the semantics of `slop`.

Null and empty texts have no words: such documents are clean and such items match nothing. Every row gets its own
result, even with a null or duplicate id. Items that share an id count once, and an item with a null id contributes
to the hit count but is not listed. If the benchmark is empty, every document is clean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from logpulse.llm.frames import anti_join
from logpulse.llm.postings import (
    DOCUMENT_COLUMNS,
    build_postings,
    document_lengths,
    find_phrases,
    words,
)
from logpulse.llm.text import document_key
from logpulse.operators.joins import Lookup, join_groups
from logpulse.workspace import materialize

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return (item_id, words, phrase) for each item's distinct n-grams. Identical n-grams share a `phrase` id."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", words("text").alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = explode(transform(starts, lambda start: F.slice("words", start, window)))
    return (
        items.select("item_id", windows.alias("words"))
        .distinct()
        .withColumn("phrase", xxhash64("words"))
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) for every row of `documents`.

    `n_hit` counts the words covered by any n-gram match, and `item_ids` lists the matched benchmark items.
    """
    windows, postings = _build_benchmark_index(documents, benchmark, window)
    matches = materialize(find_phrases(postings, windows, slop))
    hit_positions = matches.select(
        *DOCUMENT_COLUMNS, explode(sequence("first", "last")).alias("position")
    )
    hits = hit_positions.groupBy(*DOCUMENT_COLUMNS).agg(
        count_distinct("position").alias("n_hit")
    )
    item_lookup = Lookup(windows.select("phrase", "item_id"))
    matched_items = item_lookup.attach(
        matches.select(*DOCUMENT_COLUMNS, "phrase").distinct(), ["phrase"]
    )
    items = matched_items.groupBy(*DOCUMENT_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    contamination = materialize(join_groups(hits, items, DOCUMENT_COLUMNS))
    return join_groups(
        document_lengths(postings), contamination, DOCUMENT_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of `documents` that contain no benchmark n-gram."""
    windows, postings = _build_benchmark_index(documents, benchmark, window)
    return anti_join(
        documents,
        find_phrases(postings, windows, slop).select("doc_key"),
        document_key(),
    )


def _build_benchmark_index(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark's n-grams and the document postings for their terms."""
    windows = materialize(build_benchmark_windows(benchmark, window))
    return windows, build_postings(
        documents, windows.select(explode("words").alias("term"))
    )
