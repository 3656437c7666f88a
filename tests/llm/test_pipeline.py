"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logpulse.sources.datasets import dataset_path
from logpulse.workspace import materialize
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    junk,
    edge_case_documents,
    random_prose,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.samples import arrow_table, create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def with_metadata(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, text and "en", None, None if text is None else len(text))
        for doc_id, text in rows
    ]


def write_data_folder(
    folder, documents: list[tuple], labels: list[tuple], benchmark: list[tuple]
) -> str:
    tables = {
        "documents": arrow_table(SCHEMA, with_metadata(documents)),
        "labels": arrow_table("doc_id bigint, quality int", labels),
        "benchmark": arrow_table("item_id bigint, text string", benchmark),
    }
    for name, table in tables.items():
        pq.write_table(table, dataset_path(folder, name))
    return str(folder)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(24)
    passage = random_prose(rng, 8)
    benchmark_text = random_prose(rng, 4)
    unique_text = random_prose(rng, 12)
    texts = {doc_id: random_prose(rng, rng.randint(2, 30)) for doc_id in range(100)}
    texts |= {0: random_prose(rng, 30), 1: f"{random_prose(rng, 12)} {passage}"}
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(130)]
    texts |= {doc_id: junk(rng) for doc_id in range(100, 140)}
    texts |= {
        200: texts[0],
        201: f"{texts[0]} More.",
        300: f"{passage} {unique_text}",
        400: f"{random_prose(rng, 9)} {benchmark_text}",
    }
    data_dir = write_data_folder(
        tmp_path, list(texts.items()), labels, [(1, benchmark_text)]
    )

    docs = spark.read.parquet(dataset_path(data_dir, "documents"))
    expected_changes = [
        dict.fromkeys(range(100, 140)),
        {200: None, 201: None},
        {300: unique_text},
        {400: None},
    ]
    for stage, changes in zip(STAGES.values(), expected_changes):
        docs = materialize(stage(spark, docs, data_dir))
        texts = {doc_id: text for doc_id, text in (texts | changes).items() if text}
        assert_same_rows(docs, with_metadata(list(texts.items())))
    assert sorted_rows(corpus_pipeline.run(spark, data_dir).select("doc_id")) == [
        (doc_id,) for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_documents(), []], ids=["odd rows", "no rows"]
)
@pytest.mark.parametrize("name", STAGES)
def test_stage_passes_rows_through_when_nothing_matches(
    name, rows, spark, request, side_by_side, tmp_path_factory
):
    def run_stage(name, rows):
        docs = with_clashing_columns(create_df(spark, SCHEMA, with_metadata(rows)))
        data_dir = write_data_folder(
            tmp_path_factory.mktemp(name), [], [(None, None), (4, 1)], [(None, None)]
        )
        return docs.dtypes, materialize(STAGES[name](spark, docs, data_dir))

    input_dtypes, result = side_by_side(request.node, run_stage)
    if name == "best_fit_packing":
        assert_same_rows(
            result.filter("token_start = 0").select("doc_id"), [row[:1] for row in rows]
        )
    else:
        deduplicated_rows = list(set(rows) - {max(rows[6:8], default=None)})
        assert result.dtypes == input_dtypes
        assert_same_rows(
            without_clashing_columns(result),
            with_metadata(deduplicated_rows if "near" in name else rows),
        )
