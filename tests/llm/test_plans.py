"""Compare the exact corpus jobs with their reference SQL on stored datasets."""

import pytest

from logpulse.llm import plans
from logpulse.llm.__main__ import main
from logpulse.llm.sql import load_statement
from tests.comparison import assert_same_table, run_sql


@pytest.mark.parametrize(
    "plan",
    [
        plans.warc_round_trip,
        plans.url_verdicts,
        plans.benchmark_contamination,
        plans.near_duplicate_groups,
    ],
)
def test_plan_matches_reference_sql(plan, spark, request, side_by_side, data_root):
    data_dir = str(data_root / "sf0.01")
    result = side_by_side(request.node, lambda plan: plan(spark, data_dir).toArrow())
    assert_same_table(result, run_sql(data_dir, load_statement(plan.__name__)))


def test_job_runs_from_cli(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    main(["document_fingerprints", data_dir, f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == plans.read_table(spark, data_dir, "documents").count()
    )
