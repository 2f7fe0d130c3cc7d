"""Tests for the operators' physical plans and command-line interface."""

import pytest

from leadtrail.llm import queries
from leadtrail.llm.__main__ import main
from tests.llm.corpora import read_stored_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query, python_steps",
    [
        (queries.token_round_trip, 2),
        (queries.toxicity_scores, 1),
        (queries.benchmark_contamination, 1),
    ],
)
def test_row_wise_operators_read_each_text_once_without_shuffling(
    spark, sample_corpus, query, python_steps
):
    plan = get_physical_plan(query(spark, sample_corpus))
    assert plan.count("ArrowEvalPython") == plan.count("apply(") == python_steps
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_cli_writes_result_to_parquet(spark, odd_rows, tmp_path):
    main(["shard_manifest", "--data", odd_rows, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        read_stored_rows(odd_rows)
    )
