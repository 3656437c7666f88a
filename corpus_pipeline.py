"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing `labels` and `benchmark`.
All stages except the last preserve their input columns, regardless of name. Empty input produces empty output, and
texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from logpulse.llm.decontamination import drop_contaminated
from logpulse.llm.near_duplicates import drop_near_duplicates
from logpulse.llm.packing import write_sequences
from logpulse.llm.plans import train_quality_ranker, read_table
from logpulse.llm.quality import drop_low_quality
from logpulse.llm.sentence_spans import drop_repeated_spans
from logpulse.llm.tokens import Tokenizer
from logpulse.workspace import advance, new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on `labels`.

    Null text is scored as an empty string. Rows with equal scores, including duplicates, are kept or dropped together.
    All rows are kept unless both positive and negative labels are present.
    """
    return drop_low_quality(
        docs, train_quality_ranker(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the lowest id.

    One row is kept per duplicate id. Rows with a null id and documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents that become empty, and update `n_chars`.

    Rows with null or empty text, or a null id, are unchanged. Duplicate rows have the same passages removed.
    """
    return drop_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a `benchmark` item, or all of a shorter item.

    Each row is checked on its own text, regardless of id. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into training sequences in a new shared directory, and return their layout.

    A null or empty text contributes a single end-of-text token.
    """
    return write_sequences(docs, Tokenizer(), new_folder(spark, "sequences"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written as Parquet to the shared directory and read back.

    When a stage finishes, its intermediate results and the previous stage's output are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = advance(docs, lambda df: stage(spark, df, sf_dir))
    return docs
