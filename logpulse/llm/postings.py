"""A positional inverted index of a corpus, with exact and proximity phrase search.

The index is a materialized table of postings (term, doc_id, doc_key, position). A phrase is matched by shifting each
term's posting list back by the term's offset in the phrase and intersecting the lists, rarest first. The join key
includes (document, position) and is never the term alone, so even a word that makes up a third of the corpus is not a
hot key. Only DataFrame operations are used.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null text has no words.
Documents are identified by `doc_key`, so ids may be null or non-unique; duplicate rows match once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from logpulse.llm.frames import semi_join
from logpulse.llm.text import document_key, lower_ascii
from logpulse.operators.columns import with_column_once
from logpulse.operators.joins import Lookup
from logpulse.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "doc_key"]

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Sentinel term appended to every row. It is never a valid word, and its position is the document's length.
_END_MARKER = ""
_POSTING_COLUMNS = ["doc_key", "position", "term"]
_CANDIDATE_KEY = [*DOCUMENT_COLUMNS, "phrase", "start"]


def words(text: Column | str) -> Column:
    """Tokenize a text into an ordered array of terms."""
    return transform(_extract_words(text), lower_ascii)


def build_postings(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Materialize postings for every word in `documents`, or only for the terms in `vocabulary` (term) if given."""
    keyed = with_column_once(
        documents.select("doc_id", "text"), "doc_key", document_key()
    )
    tokens = keyed.select(
        *DOCUMENT_COLUMNS,
        posexplode(array_append(_extract_words("text"), _END_MARKER)).alias(
            "position", "word"
        ),
    )
    postings = with_column_once(tokens, "term", lower_ascii(col("word"))).drop("word")
    if vocabulary is not None:
        end_marker = documents.sparkSession.range(1).select(lit(_END_MARKER))
        postings = semi_join(postings, vocabulary.select("term").union(end_marker))
    return materialize(postings)


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return (doc_id, doc_key, n_words) for every indexed row. The count includes out-of-vocabulary words."""
    return postings.filter(col("term") == _END_MARKER).select(
        *DOCUMENT_COLUMNS, col("position").cast("bigint").alias("n_words")
    )


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return (doc_id, doc_key, phrase, first, last, drift) for each occurrence of `phrases` (phrase, words).

    `phrase` is an id for its `words`; `first` and `last` are word positions. With `slop` 0, matches are exact.
    Otherwise the phrase is anchored on its rarest word, and each other word may be up to `slop` positions from its
    expected position, allowing for insertions and transpositions. `drift` is the largest such distance, so 0 indicates
    an exact match.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    distinct_phrases = phrases.select(
        "phrase", "words", size("words").alias("size")
    ).distinct()
    terms = Lookup(
        distinct_phrases.select(
            "phrase", "size", posexplode("words").alias("offset", "term")
        )
    )
    candidates = materialize(_intersect_rarest(postings, terms.rows, slop))
    expected = _explode_slop_positions(terms.attach(candidates, ["phrase"]), slop)
    matches = expected.join(
        semi_join(postings, candidates.select("doc_key")).select(*_POSTING_COLUMNS),
        _POSTING_COLUMNS,
    )
    drift = col("position") - col("start") - col("offset")
    nearest_then_earliest = F.abs(4 * drift + 1)
    return (
        matches.groupBy(*_CANDIDATE_KEY, "size", "offset")
        .agg(min_by("position", nearest_then_earliest).alias("position"))
        .groupBy(*_CANDIDATE_KEY, "size")
        .agg(
            count("*").alias("present"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.max(F.abs(drift)).alias("drift"),
        )
        .filter(col("present") == col("size"))
        .select(*DOCUMENT_COLUMNS, "phrase", "first", "last", "drift")
    )


def _intersect_rarest(postings: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Find candidate start positions by intersecting the posting lists of each phrase's two rarest terms.

    This leaves few candidates to join against the longer posting lists.
    """
    frequencies = Lookup(
        semi_join(postings, terms.select("term")).groupBy("term").count()
    )
    terms_by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
    rarest = get("terms", 0)
    second_rarest = coalesce(get("terms", 1), get("terms", 0))
    anchors = Lookup(
        frequencies.attach(terms, ["term"])
        .groupBy("phrase")
        .agg(terms_by_frequency.alias("terms"))
        .filter(rarest["count"].isNotNull())
        .select(
            "phrase",
            rarest["term"].alias("term"),
            rarest["offset"].alias("offset"),
            second_rarest["term"].alias("second_term"),
            second_rarest["offset"].alias("second_offset"),
        )
    )
    anchor_postings = anchors.attach(postings, ["term"]).filter(
        col("phrase").isNotNull()
    )
    expected = anchor_postings.select(
        *DOCUMENT_COLUMNS,
        "phrase",
        (col("position") - col("offset")).alias("start"),
        col("second_term").alias("term"),
        col("second_offset").alias("offset"),
    )
    second_postings = semi_join(
        postings, anchors.rows.select("second_term"), col("term")
    ).select(*_POSTING_COLUMNS)
    return (
        _explode_slop_positions(expected, slop)
        .join(second_postings, _POSTING_COLUMNS, "left_semi")
        .select(*_CANDIDATE_KEY)
        .distinct()
    )


def _explode_slop_positions(terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per `position` within `slop` of its expected position, `start` + `offset`."""
    expected_position = col("start") + col("offset")
    return terms.withColumn(
        "position",
        explode(sequence(expected_position - slop, expected_position + slop)),
    )


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
