"""Token counting and encoding of full texts with a given byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from logpulse.llm.text import sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Splits text into pre-tokens before BPE merges. The group matters for performance: its alternatives need no
# lookahead, so they are matched in one pass. Without it they are tried one after another for every pre-token.
_PRETOKENIZE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Text is encoded in chunks, because a very long run of whitespace overflows the tokenizer's stack. A chunk ends
# before a space and a word, which is already a pre-token boundary; it is split elsewhere only if there is none.
_CHUNK_PATTERN = re.compile(r".{1,50000}+\Z|.{1,50000}(?= \S)|.{1,50000}", re.DOTALL)
# Leading bytes of UTF-8 characters that are never whitespace. A space before one always starts a new pre-token.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
# Texts are split into words in batches of about this many bytes, and each distinct word is encoded once per batch.
_ENCODE_BATCH_BYTES = 8 * 2**20
# Token ids are returned to Spark in small batches, so that a worker never holds the ids of an entire input batch.
_TEXTS_PER_OUTPUT_BATCH = 256


class Tokenizer:
    """BPE tokenizer for a vocabulary in tiktoken's rank format, by default `DEFAULT_VOCABULARY` in $TOKENIZER_DIR.

    The file is read once and serialized with the tasks. Every text, including a null or empty one, ends with the
    `end_of_text` token, the next id after the vocabulary's highest rank.
    """

    def __init__(self, path: str | None = None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.end_of_text = max(self._ranks.values()) + 1
        self._token_bytes = np.zeros(self.end_of_text, np.int32)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def count(self, text: Column | str = "text") -> Column:
        """Return the length of `encode(text)` without transferring the tokens to Spark."""

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens, word_ids, bounds in self._encoded_words(batches):
                yield pa.array(
                    np.add.reduceat(
                        tokens.value_lengths().to_numpy()[word_ids], bounds[:-1]
                    ),
                    pa.int64(),
                )

        return count_tokens(sanitize_text(text))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the text as an array of token ids."""

        @arrow_udf("array<int>")
        def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens, word_ids, bounds in self._encoded_words(batches):
                for start in range(0, len(bounds) - 1, _TEXTS_PER_OUTPUT_BATCH):
                    batch_bounds = bounds[start : start + _TEXTS_PER_OUTPUT_BATCH + 1]
                    gathered = tokens.take(word_ids[batch_bounds[0] : batch_bounds[-1]])
                    yield pa.ListArray.from_arrays(
                        gathered.offsets.take(batch_bounds - batch_bounds[0]),
                        gathered.values,
                    )

        return encode_tokens(sanitize_text(text))

    def _encoded_words(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
        """Yield, per sub-batch, the tokens of its distinct words, each word's dictionary index, and the text bounds."""
        encoding = self._encoding()
        for batch in batches:
            texts = batch.cast(pa.large_string())
            starts = np.unique(
                _buffers(texts)[1][:-1] // _ENCODE_BATCH_BYTES, return_index=True
            )[1]
            for start, end in pairwise([*starts, len(texts)]):
                words, bounds = _split_words(texts[start:end])
                word_ids = words.indices.to_numpy()
                yield self._tokens(
                    encoding, words.dictionary, word_ids[bounds[:-1]]
                ), word_ids, bounds

    def _tokens(
        self, encoding: tiktoken.Encoding, words: pa.Array, first_word_ids: np.ndarray
    ) -> pa.ListArray:
        """Return the tokens of each of the distinct `words`. The empty word maps to the end-of-text token.

        Words are encoded in concatenated segments, as each starts a new pre-token. A text's first word may not, so it
        starts a new segment. A literal end-of-text marker in the input is encoded as ordinary text.
        """
        utf8, offsets = _buffers(words)
        segments = (
            str(segment, "utf-8")
            for segment in np.split(utf8, np.unique(offsets[first_word_ids]))
        )
        chunks = (
            chunk for segment in segments for chunk in _CHUNK_PATTERN.findall(segment)
        )
        encoded = [
            encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks
        ]
        ids = np.concatenate([np.empty(0, np.int32), *encoded], dtype=np.int32)
        starts = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        eot_index = np.argmin(np.diff(offsets))
        starts[eot_index + 1 :] += 1
        return pa.ListArray.from_arrays(
            pa.array(starts, pa.int32()),
            np.insert(ids, starts[eot_index], self.end_of_text),
        )

    def _encoding(self) -> tiktoken.Encoding:
        special = {"<|endoftext|>": self.end_of_text}
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special,
        )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that starts a word. Text i has the words from `bounds[i]` up to `bounds[i + 1]`.

    Every text ends with an empty sentinel word, and no other word is empty.
    """
    utf8, offsets = _buffers(texts)
    spaces = np.flatnonzero(utf8[:-1] == ord(" "))
    ends = offsets[1:]
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[spaces] = _IS_WORD_START[utf8[1:][spaces]]
    # A text's trailing space does not start the first word of the next text.
    is_boundary[ends - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    end_indices = np.searchsorted(word_offsets, ends)
    word_offsets = np.insert(word_offsets, end_indices, ends)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(utf8)
    )
    return words.dictionary_encode(), np.append(
        0, end_indices + np.arange(1, len(texts) + 1)
    )


def _buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of `texts`, and each text's start offset plus the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
