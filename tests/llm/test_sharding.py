"""Test stratified sharding for balance, source distribution and reproducibility."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logpulse.llm import plans
from logpulse.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    edge_case_documents,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.samples import arrow_table, create_df

SCHEMA = "doc_id bigint, source string"
SIZES = {"hot": 1_500, "medium": 700, None: 130, "": 71, "rare": 7}
ROWS = list(enumerate(source for source, size in SIZES.items() for _ in range(size)))


def assert_balanced_and_gapless(assignments: list[tuple], num_shards: int) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert {counts[shard] for shard in range(num_shards)} <= {
        len(assignments) // num_shards,
        len(assignments) // num_shards + 1,
    }


@pytest.fixture(scope="module")
def assigned(spark):
    return assign_shards(create_df(spark, SCHEMA, ROWS), 7)


def test_shards_and_row_windows_preserve_source_distribution(assigned):
    ordered = sorted_rows(assigned.select("shard", "slot", "source"))
    assert_balanced_and_gapless([row[:2] for row in ordered], 7)
    shards = [[row for row in ordered if row[0] == shard] for shard in range(7)]
    for window in [
        *shards,
        *(ordered[start : start + 50] for start in range(0, len(ordered), 13)),
    ]:
        counts = Counter(source for *_, source in window)
        assert all(
            abs(counts[source] - size * len(window) / len(ROWS)) < 3
            for source, size in SIZES.items()
        )


def test_assignment_depends_on_seed_not_input_order_or_partitioning(spark, assigned):
    assert_same_rows(
        assign_shards(create_df(spark, SCHEMA, ROWS[::-1]).repartition(5), 7), assigned
    )
    reseeded = assign_shards(create_df(spark, SCHEMA, ROWS), 7, seed=1)
    same_shard_count = reseeded.join(assigned, ["doc_id", "shard"]).count()
    assert same_shard_count == pytest.approx(len(ROWS) / 7, rel=0.25)


def test_many_small_sources_are_distributed_across_shards(spark):
    rows = [
        (doc_id, f"site{doc_id}" if doc_id % 2 else "hot") for doc_id in range(2_000)
    ]
    hot_counts = (
        assign_shards(create_df(spark, SCHEMA, rows), 4)
        .filter("source = 'hot'")
        .groupBy("shard")
        .count()
    )
    assert [count for _, count in sorted_rows(hot_counts)] == pytest.approx(
        [250] * 4, abs=25
    )


def test_written_shards_are_in_slot_order(assigned, tmp_path):
    write_shards(assigned, f"{tmp_path}/shards")
    for shard in range(7):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(344))


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, shards):
    rows = [(*row, "web" if row[1] else None) for row in edge_case_documents()]
    documents = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )
    sharded_df = without_clashing_columns(assign_shards(documents, shards))
    assert_same_rows(sharded_df.drop("shard", "slot"), rows)
    assert_balanced_and_gapless(sorted_rows(sharded_df.select("shard", "slot")), shards)


def test_empty_input(spark):
    assert assign_shards(create_df(spark, SCHEMA, []), 3).isEmpty()


def test_manifest_describes_every_document(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    manifest = plans.stratified_shards(spark, data_dir)
    documents = plans.read_table(spark, data_dir, "documents")
    expected = documents.selectExpr(
        "doc_id", "length(encode(text, 'UTF-8')) + 8", "crc32(encode(text, 'UTF-8'))"
    )
    assert_same_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_gapless(
        sorted_rows(manifest.select("shard", "slot")), plans.SHARDS
    )


@pytest.mark.parametrize(
    "documents", [edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_job_writes_complete_documents_matching_manifest(
    documents, spark, tmp_path, monkeypatch
):
    schema = "doc_id bigint, text string, source string"
    rows = [(*row, "web") for row in documents]
    pq.write_table(arrow_table(schema, rows), tmp_path / "documents.parquet")
    monkeypatch.setattr(plans, "new_folder", lambda _, purpose: f"{tmp_path}/{purpose}")
    manifest = plans.stratified_shards(spark, str(tmp_path))

    stored = spark.read.schema(f"{schema}, slot bigint, shard int").parquet(
        f"{tmp_path}/shards"
    )
    assert_same_rows(stored.drop("shard", "slot"), rows)
    contents = [
        (row.shard, row.slot, (row.text or "").encode()) for row in stored.collect()
    ]
    expected = [
        (shard, slot, len(content) + 8, zlib.crc32(content))
        for shard, slot, content in contents
    ]
    assert_same_rows(manifest.select("shard", "slot", "size", "text_crc32"), expected)
