"""Tests for best-fit packing: hand-computed placements and round trips from text to token sequences."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from logpulse.llm import plans
from logpulse.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_documents,
    training_costs,
)
from logpulse.llm.tokens import Tokenizer
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    corpus,
    edge_case_documents,
    random_prose,
    with_clashing_columns,
)

COSTS = training_costs([32, 128, 512], overhead=8, attention_parity=2_048)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def total_cost(sizes: list[int], costs: dict) -> float:
    return sum(
        costs[capacity]
        for capacity in {row[0]: row[2] for row in pack_best_fit(sizes, costs)}.values()
    )


def test_places_items_in_best_fitting_bin_and_shrinks_last_bin():
    placements = pack_best_fit([7, 6, 3, 4, 2], {4: 5, 10: 10}).tolist()
    assert placements == [[0, 0, 10], [1, 0, 10], [0, 7, 10], [1, 6, 10], [2, 0, 4]]


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([4] * 4, {4: 4, 8: 9}).tolist() == [
        [bin_id, 0, 4] for bin_id in range(4)
    ]
    assert pack_best_fit([4] * 4, {4: 5, 8: 9}).tolist() == [
        [0, 0, 8],
        [0, 4, 8],
        [1, 0, 8],
        [1, 4, 8],
    ]
    assert pack_best_fit([6, 6], {6: 7, 10: 10}).tolist() == [[0, 0, 6], [1, 0, 6]]


def test_mixed_lengths_cost_less_than_max_length_and_need_little_padding():
    rng, costs = random.Random(21), training_costs()
    sizes = sorted(
        (min(int(rng.lognormvariate(6.3, 1.1)) + 1, 8_192) for _ in range(3_000)),
        reverse=True,
    )
    assert total_cost(sizes, costs) < 0.98 * total_cost(sizes, {8_192: costs[8_192]})
    assert sum(
        {row[0]: row[2] for row in pack_best_fit(sizes, costs)}.values()
    ) < 1.005 * sum(sizes)


def test_counts_and_tokens_match_full_text_encoding(spark, tokenizer):
    rng = random.Random(22)
    encode = tokenizer._encoding().encode_ordinary
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "the",
        "É",
        "雨",
        "12",
        "!?",
        "<|endoftext|>",
    ]
    rows = list(
        enumerate(
            "".join(rng.choices(fragments, k=length))
            for length in [*range(30)] * 100 + [200_000]
        )
    )
    expected = [
        (doc_id, len(encode(text)) + 1, [*encode(text), tokenizer.end_of_text])
        for doc_id, text in rows
    ]
    assert_same_rows(
        corpus(spark, rows).select("doc_id", tokenizer.count(), tokenizer.encode()),
        expected,
    )


def test_per_word_encoding_matches_standard_pretokenization(tokenizer):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    special_tokens = {"<|endoftext|>": tokenizer.end_of_text}
    reference = tiktoken.Encoding(
        "customary",
        pat_str=pattern,
        mergeable_ranks=tokenizer._ranks,
        special_tokens=special_tokens,
    )
    rng = random.Random(26)
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 30,
        "'",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "the",
        "É",
        "雨",
        *"の—1!",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in [*range(20)] * 300]
    batches = [
        pa.array(["unread", *texts]).slice(1),
        pa.array([], pa.string()),
        pa.array(["", ""]),
    ]
    encoded = [
        tokens.take(word_ids[start:end]).flatten().to_pylist()
        for tokens, word_ids, offsets in tokenizer._encoded_words(batches)
        for start, end in pairwise(offsets)
    ]
    assert encoded == [
        [*reference.encode_ordinary(text), tokenizer.end_of_text]
        for text in [*texts, "", ""]
    ]


def test_repeated_words_are_encoded_once(tokenizer, monkeypatch):
    encoding_spy = Mock(wraps=tokenizer._encoding())
    monkeypatch.setattr(Tokenizer, "_encoding", lambda _: encoding_spy)
    list(
        tokenizer._encoded_words(
            [pa.array(["Rain and more rain", "More rain and rain"] * 50)]
        )
    )
    encoder_input = " ".join(
        call.args[0] for call in encoding_spy.encode_to_numpy.call_args_list
    )
    assert sorted(encoder_input.split()) == ["More", "Rain", "and", "more", "rain"]


def test_long_runs_without_word_boundaries_round_trip(spark, tokenizer):
    texts = [" " * 2_000_000, "a" * 200_000]
    encoded = (
        corpus(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(tokenizer.encode())
        .toArrow()
    )
    assert [
        tokenizer._encoding().decode(tokens[:-1])
        for tokens in encoded.column(0).to_pylist()
    ] == texts


def test_sequences_contain_each_token_of_edge_case_documents_exactly_once(
    spark, tokenizer
):
    rng = random.Random(23)
    rows = [
        *edge_case_documents(),
        *[(doc_id, random_prose(rng, rng.randint(1, 9))) for doc_id in range(10, 200)],
    ]
    documents = with_clashing_columns(corpus(spark, rows))
    layout = pack_documents(documents, tokenizer, COSTS, pieces_per_pool=150)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(documents, layout, tokenizer).collect()
    }
    assert all(
        sum(row.piece_lengths) <= len(row.tokens) == row.capacity in COSTS
        for row in sequences.values()
    )

    tokens_by_doc = defaultdict(list)
    for chunk in layout.orderBy("token_start").collect():
        assert chunk.token_start % 512 == 0
        tokens = sequences[chunk.sequence_id].tokens[chunk.sequence_offset :][
            : chunk.n_tokens
        ]
        tokens_by_doc[chunk.doc_id, chunk.doc_key, chunk.copy] += tokens
    assert all(tokens[-1] == tokenizer.end_of_text for tokens in tokens_by_doc.values())
    decode = tokenizer._encoding().decode
    decoded_rows = [
        (key[0], decode(tokens[:-1])) for key, tokens in tokens_by_doc.items()
    ]
    assert_same_rows(
        corpus(spark, decoded_rows), [(doc_id, text or "") for doc_id, text in rows]
    )

    assert_same_rows(
        pack_documents(corpus(spark, rows[::-1]).repartition(3), tokenizer, COSTS, 150),
        layout,
    )


@pytest.mark.parametrize("module", [plans, corpus_pipeline], ids=["job", "last stage"])
def test_stored_sequences_decode_to_original_texts(
    module, spark, tokenizer, tmp_path, monkeypatch
):
    rng, data_dir = random.Random(25), str(tmp_path)
    rows = [
        *edge_case_documents(),
        *[(doc_id, random_prose(rng, 2)) for doc_id in range(10, 310)],
    ]
    corpus(spark, rows).coalesce(1).write.parquet(f"{data_dir}/documents.parquet")
    documents = plans.read_table(spark, data_dir, "documents")
    monkeypatch.setattr(module, "new_folder", lambda _, prefix: f"{data_dir}/{prefix}")
    layout = (
        plans.packed_sequences(spark, data_dir)
        if module is plans
        else module.pack(spark, documents, data_dir)
    )

    sequences = {
        row.sequence_id: row.tokens
        for row in spark.read.parquet(f"{data_dir}/sequences").collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in layout.orderBy("token_start").collect():
        sequence = sequences[chunk.sequence_id]
        assert len(sequence) == chunk.capacity
        tokens_by_doc[chunk.doc_id, chunk.doc_key, chunk.copy] += sequence[
            chunk.sequence_offset :
        ][: chunk.n_tokens]
    decode = tokenizer._encoding().decode
    decoded_rows = [
        (key[0], decode(tokens[:-1])) for key, tokens in tokens_by_doc.items()
    ]
    assert_same_rows(
        corpus(spark, decoded_rows), [(doc_id, text or "") for doc_id, text in rows]
    )
    expected_layout = pack_documents(documents, tokenizer)
    assert layout.dtypes == expected_layout.dtypes
    assert_same_rows(layout, expected_layout)


def test_empty_corpus_produces_no_sequences(spark, tokenizer):
    empty_df = corpus(spark, [])
    assert build_sequences(
        empty_df, pack_documents(empty_df, tokenizer), tokenizer
    ).isEmpty()
    with pytest.raises(ValueError, match="permitted lengths"):
        pack_documents(empty_df, tokenizer, {})
