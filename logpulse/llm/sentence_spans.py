"""Passage-level deduplication using sliding spans of sentences.

Every span of consecutive sentences is hashed, the hashes are joined across the corpus, and a sentence is removed if
it is in a span that occurred before: in a document with a lower id, or earlier in the same one. Sentences are
compared by 64-bit hashes, ignoring case and whitespace. A long passage may contain no complete span, because it lacks
sentence terminators or starts and ends inside long sentences. A word n-gram is then used as a fallback span, so every
verbatim duplicate passage of more than 50 words is caught, and only text that occurred before is removed.

Only (hash, doc_id) rows enter the global join. Even a span shared by a third of the corpus is partially aggregated to
one row per task before the shuffle, and adaptive query execution splits the skewed join back to the documents.

Rows with null, empty or very long texts are preserved, and null text stays null. Rows with a null id pass through
unchanged. Rows that share an id are not deduplicated against each other, so duplicate rows get the same result.
"""

import re
from dataclasses import dataclass
from itertools import compress
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    when,
)

from logpulse.llm.frames import join_lookup, temp_column_name
from logpulse.llm.shingles import extend_hashes, hash_all
from logpulse.llm.text import sanitize_text
from logpulse.workspace import materialize

# A sentence ends at a newline, a CJK terminator, or a terminator followed by any closing punctuation and whitespace.
_SENTENCE_END = re.compile(r"""([.!?…\n。！？](?:(?<=[\n。！？])\s*|["')\]»”’]*\s+))""")
_WORD = re.compile(r"\s*\S+\s*")

_CUT_RESULT_TYPE = pa.struct([("text", pa.string()), ("sentences", pa.int64())])


class Spans(NamedTuple):
    """A text's sentence spans, then fallback spans, in order. Offsets are in words; a blank sentence counts as one."""

    firsts_and_ends: np.ndarray
    hashes: np.ndarray
    sentence_edges: np.ndarray


@dataclass(frozen=True)
class SpanRule:
    """Span thresholds: a span has at least `sentences` consecutive sentences and at least `min_bytes` bytes.

    The minimum size excludes sequences like "Yes. No. Maybe.", which repeat by chance. Fewer sentences also qualify
    if they reach `long_bytes`, so that a passage of one or two long sentences is caught. Sizes are measured in UTF-8
    with whitespace collapsed, plus one separator byte per sentence.

    Where `passage_words` consecutive words contain no span, an n-gram of `stand_in_words` words is the fallback span.
    The n-gram whose first eight bytes hash lowest is chosen, so it is the same wherever the passage occurs (Schleimer
    et al., "Winnowing: local algorithms for document fingerprinting", 2003).
    """

    sentences: int = 3
    min_bytes: int = 128
    long_bytes: int = 192
    passage_words: int = 51
    stand_in_words: int = 32

    def __post_init__(self):
        if self.sentences < 1 or not 0 < self.min_bytes <= self.long_bytes:
            raise ValueError("a span needs a sentence, and 0 < min_bytes <= long_bytes")
        if not 4 <= self.stand_in_words <= self.passage_words:
            raise ValueError("a stand-in needs four words, and must fit into a passage")

    def spans(self, sentences: list[str]) -> Spans:
        """Find and hash the sentence spans and fallback spans of one text."""
        normalized = (
            "\n".join([*map(" ".join, map(str.split, sentences)), ""]).lower().encode()
        )
        single_line = normalized.replace(b"\n", b" ")
        sentence_offsets = _offsets_after("\n", normalized)
        word_offsets = _offsets_after(" ", single_line)
        spans = self._sentence_spans(sentence_offsets)
        word_indices = word_offsets.searchsorted(sentence_offsets)
        fallbacks = self._stand_ins(single_line, word_offsets, word_indices[spans])
        contents = [
            normalized[start:end] for start, end in sentence_offsets[spans].tolist()
        ]
        contents += [
            single_line[start:end] for start, end in word_offsets[fallbacks].tolist()
        ]
        return Spans(
            np.concatenate([word_indices[spans], fallbacks]),
            hash_all(contents).view(np.int64),
            word_indices,
        )

    def _sentence_spans(self, offsets: np.ndarray) -> np.ndarray:
        """Return the shortest spans starting and ending at each sentence, as rows of (start, end) sentence indices.

        These cover every longer span, so hashing them finds all duplicate spans of any length.
        """
        count = len(offsets)
        forward = self._shortest(offsets)
        backward = count**2 - 1 - self._shortest(offsets[-1] - offsets[::-1])
        ends, starts = np.divmod(backward, count)
        return np.column_stack(
            np.divmod(_sorted_unique(np.append(forward, starts * count + ends)), count)
        )

    def _shortest(self, offsets: np.ndarray) -> np.ndarray:
        """Return the shortest span starting at each sentence, encoded as start * len(offsets) + end."""
        starts = np.arange(len(offsets))
        candidate_ends = np.minimum(
            starts + self.sentences, offsets.searchsorted(offsets + self.long_bytes)
        )
        ends = np.maximum(
            candidate_ends, offsets.searchsorted(offsets + self.min_bytes)
        )
        return (starts * len(offsets) + ends)[ends < len(offsets)]

    def _stand_ins(
        self, text: bytes, word_offsets: np.ndarray, spans: np.ndarray
    ) -> np.ndarray:
        """Select fallback spans. Spans on a passage boundary are ignored: their outer sentence may extend elsewhere."""
        num_passages = max(len(word_offsets) - self.passage_words, 0)
        enclosing_ranges = (
            np.clip(spans[:, 1] - self.passage_words + 1, 0, spans[:, 0]),
            spans[:, 0],
        )
        starts = np.flatnonzero(
            ~_coverage_mask(*enclosing_ranges, len(word_offsets))[:num_passages]
        )
        if len(starts):
            prefixes = np.ndarray(len(text) - 7, "<u8", text, strides=1)[
                word_offsets[: -self.stand_in_words]
            ]
            hash_windows = sliding_window_view(
                extend_hashes(0, prefixes), self.passage_words - self.stand_in_words + 1
            )
            starts = _sorted_unique(starts + hash_windows[starts].argmin(axis=1))
        return np.column_stack([starts, starts + self.stand_in_words])


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that concatenating them restores the text."""
    parts = [*_SENTENCE_END.split(text), ""]
    return list(filter(None, map(add, parts[::2], parts[1::2])))


def cut_repeated_spans(documents: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from `text`, keeping every row, and add `removed_sentences` and `removed_chars` counts.

    Partially removed sentences also count as removed.
    """
    result_col = temp_column_name()
    result = col(result_col)
    output_cols = {
        "text": coalesce(result["text"], "text"),
        "removed_sentences": result["sentences"],
        "removed_chars": coalesce(
            F.length("text") - F.length(result["text"]), lit(0)
        ).cast("bigint"),
    }
    return (
        _with_cuts(documents, rule, result_col)
        .withColumns(output_cols)
        .drop(result_col)
    )


def drop_repeated_spans(documents: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans like `cut_repeated_spans`, but add no columns and drop fully duplicated documents."""
    result_col = temp_column_name()
    deduped_text = col(result_col)["text"]
    remaining = _with_cuts(documents, rule, result_col).filter(
        deduped_text.isNull() | deduped_text.rlike(r"\S")
    )
    return remaining.withColumn("text", coalesce(deduped_text, "text")).drop(result_col)


def _with_cuts(documents: DataFrame, rule: SpanRule, result_col: str) -> DataFrame:
    """Add `result_col`, a struct of the deduplicated `text` (null if unchanged) and the removed `sentences` count."""

    @arrow_udf("struct<text: string, sentences: bigint>")
    def cut_spans(texts: pa.Array, seen: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_repeats(text.as_py(), hashes.as_py(), rule)
                for text, hashes in zip(texts, seen)
            ],
            _CUT_RESULT_TYPE,
        )

    joined = join_lookup(
        documents,
        _find_repeated_spans(documents, rule),
        {"doc_id": col("doc_id")},
        result_col,
    )
    affected_text = when(col(result_col).isNotNull(), sanitize_text())
    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    return joined.withColumn(
        result_col,
        cut_spans.asNondeterministic()(affected_text, col(result_col)["seen"]),
    )


def _find_repeated_spans(documents: DataFrame, rule: SpanRule) -> DataFrame:
    """Return (doc_id, seen) for documents with a duplicate span. `seen` holds the hashes found in earlier documents."""

    @arrow_udf("array<bigint>")
    def span_hashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [rule.spans(split_sentences(text.as_py())).hashes for text in texts],
            pa.list_(pa.int64()),
        )

    docs_with_id = documents.filter(col("doc_id").isNotNull())
    hashed = materialize(
        docs_with_id.select("doc_id", span_hashes(sanitize_text()).alias("spans"))
    )
    spans = hashed.select("doc_id", explode("spans").alias("span"))
    span_stats = spans.groupBy("span").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("occurrences")
    )
    duplicates = materialize(
        span_stats.filter(col("occurrences") > 1).drop("occurrences")
    )
    is_first = col("doc_id") == col("first_id")
    original_span = when(is_first, col("span"))
    seen = collect_set(when(~is_first, col("span")))
    has_repeat = F.count("*") > size(collect_set(original_span))
    doc_matches = (
        spans.join(duplicates, "span")
        .groupBy("doc_id")
        .agg(seen.alias("seen"), has_repeat.alias("has_repeat"))
    )
    return doc_matches.filter("has_repeat").drop("has_repeat")


def _remove_repeats(
    text: str | None, seen_hashes: list[int] | None, rule: SpanRule
) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    sentences = split_sentences(text)
    span_ranges, hashes, bounds = rule.spans(sentences)
    seen, duplicate_indices = set(seen_hashes), []
    for span_index, span_hash in enumerate(hashes.tolist()):
        if span_hash in seen:
            duplicate_indices.append(span_index)
        seen.add(span_hash)
    if not duplicate_indices:
        return None, 0
    drop_mask = _coverage_mask(*span_ranges[duplicate_indices].T, bounds[-1])
    removed_counts = np.add.reduceat(drop_mask, bounds[:-1], dtype=int)
    lengths = np.diff(bounds)
    for i in np.flatnonzero((0 < removed_counts) & (removed_counts < lengths)):
        sentences[i] = "".join(
            compress(_WORD.findall(sentences[i]), ~drop_mask[bounds[i] : bounds[i + 1]])
        )
    return "".join(
        compress(sentences, (removed_counts < lengths).tolist())
    ), np.count_nonzero(removed_counts)


def _offsets_after(separator: str, text: bytes) -> np.ndarray:
    """Return 0 followed by the byte offset after each separator."""
    return np.flatnonzero(
        np.frombuffer(separator.encode() + text, np.uint8) == ord(separator)
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the given `length` marking the positions covered by any [start, end) range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. `np.unique` is several times slower on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
