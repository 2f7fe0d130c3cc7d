"""End-to-end CLI tests, from stored tables through CSV export and load to reports."""

import shlex

import pytest

from leadtrail.cli import main
from leadtrail.sources.catalog import RAW_TABLES
from tests.builders import change, customer, product, store, touch
from tests.comparison import assert_rows, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command, expanding ``@name`` to ``tmp_path/name``."""
    return lambda command: main(shlex.split(command.replace("@", f"{tmp_path}/")))


def test_valid_data_round_trips_through_csv_and_passes_strict_refresh(
    spark, run, tmp_path, capsys
):
    table_names = " ".join(table.name for table in RAW_TABLES)
    store(
        tmp_path / "made",
        raw_customers=[customer(cust_id, "2026-01-10") for cust_id in "ABC"],
        raw_marketing_events=[
            touch("2026-01-11 09:00", "A", "click", cost="0.25"),
            touch("2026-01-12 09:00", "A", "lead", cost="2.5"),
            touch("2026-01-13 09:00", "B", "lead", channel="app"),
        ],
        raw_product_events=[product("2026-01-15", "A", "account opened")],
    )
    assert run(f"export {table_names} --root @made --target @csv") == 0
    assert (
        run(
            "refresh --strict --deliveries @csv --raw @raw --mart @mart --evidence @found"
        )
        == 0
    )
    for table in RAW_TABLES:
        source_df, loaded_df = (
            table.read(spark, str(tmp_path / subdir)) for subdir in ("made", "raw")
        )
        assert_rows(loaded_df, collect_sorted_tuples(source_df))

    assert run("backfill 2026-01-12 2026-01-14 --raw @raw --mart @mart") == 0
    assert run("check --raw @raw --mart @mart --evidence @found") == 0
    capsys.readouterr()
    assert (
        run("report channels --mart @mart --channels web --first-day 2026-01-01") == 0
    )
    stdout = capsys.readouterr().out
    assert "ch_web" in stdout and "ch_app" not in stdout


def test_failed_check_sets_the_exit_status(run, awkward, capsys):
    assert run(f"build-mart --raw {awkward} --mart @mart") == 0
    assert run(f"check --raw {awkward} --mart @mart --evidence @found") == 1
    assert "approvals_without_application" in capsys.readouterr().err


def test_sql_command_queries_mart_and_raw_tables(run, awkward, capsys):
    mart_total_sql = "(SELECT sum(cost) FROM mart.fact_marketing_daily)"
    totals_match_sql = f"{mart_total_sql} = sum(cost) FROM raw.raw_marketing_events"
    assert run(f"build-mart --raw {awkward} --mart @mart") == 0
    assert run(f"sql 'SELECT {totals_match_sql}' --mart @mart --raw {awkward}") == 0
    assert "true" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, run, awkward, tmp_path):
    assert run(f"query kpi_overview --output @result --data {awkward}") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_all_event_streams_run_together(spark, run, awkward, tmp_path):
    for table in RAW_TABLES[1:]:
        table.read(spark, awkward).write.parquet(str(tmp_path / table.name))
    source_args = "--marketing @raw_marketing_events --products @raw_product_events"
    assert run(f"stream-events {source_args} --raw {awkward} --state @state") == 0
    assert len(list(tmp_path.glob("state/*/*/changes-000000001/_COMMITTED"))) == 7


def test_target_option_is_rejected_when_query_writes_no_tables(run, empty):
    with pytest.raises(SystemExit, match="stores no tables"):
        run(f"query kpi_overview --target @tables --data {empty}")


def test_erased_customers_are_excluded_from_stored_reports(spark, run, tmp_path):
    store(
        tmp_path / "raw",
        raw_customers=[customer(cust_id) for cust_id in "AB"],
        raw_marketing_events=[touch("2025-01-02", cust_id, "lead") for cust_id in "AB"],
        customer_changes=[change(1, "2025-04-01", "delete", "B")],
    )
    assert run("erase --feeds @raw --raw @raw --mart @mart") == 0
    assert run("reports --raw @raw --target @reports --channels web") == 0
    overview_df = spark.read.parquet(str(tmp_path / "reports" / "kpi_overview.parquet"))
    assert_rows(overview_df.select("leads"), [(1,)])
