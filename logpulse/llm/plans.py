"""Predefined corpus jobs: functions of (spark, data_dir) that apply one operator to a full table in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as NAME.parquet.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
)

from logpulse.llm.decontamination import measure_contamination
from logpulse.llm.fingerprints import with_fingerprints
from logpulse.llm.language import identify_languages, train_language_model
from logpulse.llm.minmax_hash import MinMaxHasher
from logpulse.llm.near_duplicates import find_near_duplicates
from logpulse.llm.packing import write_sequences
from logpulse.llm.quality import (
    QualityRanker,
    fit_ranker,
    preference_pairs,
    score_threshold,
)
from logpulse.llm.sentence_spans import cut_repeated_spans
from logpulse.llm.sharding import assign_shards, write_shards
from logpulse.llm.tokens import Tokenizer
from logpulse.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from logpulse.llm.warc import extract_page_id, read_warc, write_warc
from logpulse.sources.datasets import dataset_path
from logpulse.workspace import materialize, new_folder

MIN_QUALITY_SCORE = 0.3
SHARDS = 24
# Crawl policy: allow and block rules by host and path.
URL_RULES = (
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def train_quality_ranker(documents: DataFrame, labels: DataFrame) -> QualityRanker:
    """Train a quality ranker on the labeled `documents`, excluding the 20% held out for evaluation."""
    train_labels = labels.filter(~_is_quality_holdout()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    return fit_ranker(documents, preference_pairs(train_labels))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and estimate its number of distinct shingles."""
    return with_fingerprints(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. `predicted` uses a fixed threshold and `kept` uses a quantile threshold."""
    documents = read_table(spark, data_dir, "documents")
    ranker = train_quality_ranker(documents, read_table(spark, data_dir, "labels"))
    scores = materialize(documents.select("doc_id", ranker.score().alias("score")))
    return scores.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        (col("score") >= score_threshold(scores)).alias("kept"),
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from every document's text and report how much was removed."""
    return cut_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The 25% of documents flagged `held_out` are excluded from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back, verify and return the records."""
    output_dir = new_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and compute a digest of the matched item ids."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% Jaccard similarity on three-word shingles and flag one per cluster to keep."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinMaxHasher(shingle_words=3, percent=85),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to `SHARDS` shards stratified by source, then read back and return the assignments.

    `size` is the text length in bytes plus eight for the id. Shards are balanced by row count, as recorded in `law`.
    Assignments are not guaranteed to be stable when a shard is added, so `grown_shard` is null.
    """
    output_dir = new_folder(spark, "shards")
    assigned = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    write_shards(assigned, output_dir)
    stored = spark.read.schema(assigned.schema).parquet(output_dir)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed training sequences of 512 to 8,192 tokens, then read back and return the layout."""
    return write_sequences(
        read_table(spark, data_dir, "documents"),
        Tokenizer(),
        new_folder(spark, "sequences"),
    )


def _is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the id string modulo `of` equals `fold`. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
