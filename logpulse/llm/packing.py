"""Best-fit packing of documents into training sequences of several permitted lengths.

A document is cut only if it exceeds the longest length. Pieces are placed longest first, each into the open sequence
of any length that it fills most tightly. Where none has room, a sequence of the length with the least cost per token
is opened, and in the end every sequence shrinks to the cheapest length that holds its contents (after Friesen and
Langston, "Variable sized bin packing", 1986). Pieces are dealt by hash into pools of a fixed size that are packed
side by side, from their lengths alone; a pool wastes about one sequence more than a global packing would.

Every row is packed, and every token exactly once: a null or empty text as its end-of-text token, a row without an id
like any other, and a repeated row once per `copy`. Ties are broken by hash, so the result does not depend on how the
input is partitioned or ordered. No rows give no sequences.
"""

import bisect
import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from logpulse.llm.frames import semi_join, anti_join, number_duplicates
from logpulse.llm.text import document_key
from logpulse.llm.tokens import Tokenizer
from logpulse.operators.joins import Lookup
from logpulse.workspace import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_POOL = 8192

_LAYOUT_SCHEMA = (
    "doc_id bigint, doc_key bigint, copy bigint, token_start bigint, n_tokens bigint, "
    "sequence_id bigint, sequence_offset bigint, capacity bigint"
)
# Maps each per-piece layout column to the array column that stores it in a sequence row.
_PIECE_ARRAYS = {
    "sequence_offset": "piece_offsets",
    "doc_id": "doc_ids",
    "doc_key": "doc_keys",
    "copy": "copies",
    "token_start": "token_starts",
    "n_tokens": "piece_lengths",
}


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_parity: float = 65_536,
) -> dict[int, float]:
    """Return the compute cost of one sequence of each length, in token equivalents.

    The cost is the token count plus a fixed `overhead` and a quadratic attention term, which equals the token count
    at `attention_parity` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Pack items of `sizes` in the given order and return one (bin, offset in bin, final bin capacity) row per item."""
    remaining = sum(sizes)
    open_bins, bin_loads, placements = [], [], []
    for size in sizes:
        best_fit_index = bisect.bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space, bin_id = _choose_cheapest_length(costs, size, remaining), len(
                bin_loads
            )
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        remaining -= size
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    capacities = [_choose_cheapest_length(costs, load, load) for load in bin_loads]
    return np.array(
        [(bin_id, offset, capacities[bin_id]) for bin_id, offset in placements],
        np.int64,
    ).reshape(-1, 3)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """The layout of the sequences, one row per piece. `costs` has the permitted lengths; see `training_costs`.

    The `n_tokens` tokens from `token_start` on of the document (doc_id, doc_key, copy) lie at `sequence_offset` in
    the sequence `sequence_id`, whose length is `capacity`. Sequence ids are unique, but not consecutive.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("there must be permitted lengths, all of them positive")
    max_length = max(costs)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("n_tokens", "descending"), ("lot", "ascending")]
        ).drop_columns(["lot", "pool"])
        bins, offsets, capacities = pack_best_fit(pool["n_tokens"].to_pylist(), costs).T
        placements = {
            "sequence_id": (key[0].as_py() << 32) + bins,
            "sequence_offset": offsets,
            "capacity": capacities,
        }
        return pa.table({name: pool[name] for name in pool.column_names} | placements)

    columns = [
        col("doc_id").cast("bigint"),
        document_key().alias("doc_key"),
        tokenizer.count().alias("length"),
    ]
    lengths = materialize(documents.select(*columns))
    n_pools = math.ceil(
        (lengths.agg(F.sum(ceil(col("length") / max_length))).first()[0] or 1)
        / pieces_per_pool
    )
    return (
        number_duplicates(lengths, col("doc_key"), "copy")
        .withColumn(
            "token_start", explode(sequence(lit(0), col("length") - 1, lit(max_length)))
        )
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(max_length))
        )
        .withColumn("lot", xxhash64("doc_key", "copy", "token_start"))
        .withColumn("pool", pmod("lot", lit(n_pools)))
        .drop("length")
        .groupBy("pool")
        .applyInArrow(pack_pool, _LAYOUT_SCHEMA)
    )


def build_sequences(
    documents: DataFrame, layout: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the training sequences for a layout as (sequence_id, capacity, piece arrays..., tokens).

    `tokens` is padded to `capacity` with the end-of-text token; `piece_lengths` defines the attention boundaries.
    `piece_offsets`, `doc_ids`, `doc_keys`, `copies` and `token_starts` record each piece's position and source.
    """
    layout_lookup = Lookup(layout)
    duplicate_keys = layout_lookup.rows.filter(col("copy") > 0).select("doc_key")
    texts = documents.select(document_key().alias("doc_key"), "text")
    if not duplicate_keys.isEmpty():
        texts = anti_join(texts, duplicate_keys).union(
            semi_join(texts, duplicate_keys).dropDuplicates(["doc_key"])
        )
    encoded = texts.select("doc_key", tokenizer.encode().alias("tokens"))
    piece_tokens = F.slice(
        "tokens", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    piece = struct(*_PIECE_ARRAYS, piece_tokens.alias("tokens"))
    padding = array_repeat(
        lit(tokenizer.end_of_text), (col("capacity") - col("filled")).cast("int")
    )
    return (
        encoded.join(
            (
                broadcast(layout_lookup.rows)
                if layout_lookup.fits_broadcast
                else layout_lookup.rows
            ),
            "doc_key",
        )
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("n_tokens").alias("filled"),
        )
        .select(
            "sequence_id",
            "capacity",
            *[
                col("pieces")[name].alias(array_name)
                for name, array_name in _PIECE_ARRAYS.items()
            ],
            concat(flatten("pieces.tokens"), padding).alias("tokens"),
        )
    )


def write_sequences(
    documents: DataFrame, tokenizer: Tokenizer, output_dir: str
) -> DataFrame:
    """Pack `documents`, write the training sequences to a new `output_dir`, and return the layout read back from it."""
    sequences = build_sequences(
        documents, pack_documents(documents, tokenizer), tokenizer
    )
    sequences.write.parquet(output_dir)
    stored = documents.sparkSession.read.schema(sequences.schema).parquet(output_dir)
    pieces = inline(arrays_zip(*_PIECE_ARRAYS.values())).alias(*_PIECE_ARRAYS)
    return stored.select("sequence_id", "capacity", pieces).select(
        *StructType.fromDDL(_LAYOUT_SCHEMA).names
    )


def _choose_cheapest_length(
    costs: Mapping[int, float], min_length: int, available_tokens: int
) -> int:
    """Return the length of at least `min_length` with the lowest cost per token, given `available_tokens` to pack."""
    candidates = [length for length in sorted(costs) if length >= min_length]
    return min(
        candidates, key=lambda length: costs[length] / min(length, available_tokens)
    )
