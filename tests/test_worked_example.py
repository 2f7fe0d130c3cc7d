"""Test the mart, reports and checks against hand-calculated results for five synthetic customers.

C1 has events spanning a year boundary, a second lead and a repeated stage. C2 has two leads with
the same timestamp and an approval before its application. C3 has an account but no lead, and C4
has no events. C5 has a lead and an impression with the same timestamp, a card without an account,
and an approval without an application. C9 is missing from the customer table.
"""

from datetime import date

import pytest

from leadtrail import domain
from leadtrail.jobs.mart import build_mart, describe_mart
from leadtrail.jobs.quality import CHECK_RESULTS_TABLE, QualityError, run_checks
from leadtrail.operators import dimensions, integrity, quality, reports
from leadtrail.operators.reports import View
from leadtrail.sources import catalog
from leadtrail.sources.tables import MissingValueError, table_path
from tests.builders import (
    at,
    customer,
    create_dataframe,
    to_decimal,
    product,
    store,
    touch,
)
from tests.comparison import assert_rows, get_file_mtimes, collect_sorted_tuples

CUSTOMERS = [
    customer("C1", "2025-12-28", "26-35", "AD", "mass"),
    customer("C2", "2025-12-31", "36-45", "ES", "affluent"),
    customer("C3", "2026-01-01", "18-25", "FR", "mass"),
    customer("C4", "2026-01-01", "60+", "AD", "mass"),
    customer("C5", "2026-01-03", "46-60", "ES", "affluent"),
]
MARKETING = [
    touch("2025-12-31 23:59:59", "C1", "impression", "CMP01", "web", "0.002"),
    touch("2026-01-01 00:00:00", "C1", "click", "CMP01", "web", "0.25"),
    touch("2026-01-03 10:00:00", "C1", "lead", "CMP01", "web", "2.5"),
    touch("2026-01-04 10:00:00", "C1", "lead", "CMP07", "app", source="seo"),
    touch("2026-01-04 09:00:00", "C2", "lead", "CMP07", "app", source="seo"),
    touch("2026-01-04 09:00:00", "C2", "lead", "CMP05", "web", "2.5", source="email"),
    touch("2026-01-04 12:00:00", "C5", "impression", "CMP01", "web", "0.002"),
    touch("2026-01-04 12:00:00", "C5", "lead", "CMP07", "branch", source="seo"),
    touch("2026-01-03 11:00:00", "C9", "lead", "CMP01", "web", "2.5"),
]
PRODUCTS = [
    product("2026-01-05 09:00", "C1", "account opened"),
    product("2026-01-11 09:00", "C1", "account opened"),
    product("2026-01-05 09:00", "C1", "card opened"),
    product("2026-01-11 09:00", "C1", "card activated"),
    product("2026-01-20 09:00", "C1", "loan applied", 10_000),
    product("2026-01-25 09:00", "C1", "loan approved", 10_000),
    product("2026-01-05 09:00", "C2", "account opened"),
    product("2026-01-20 09:00", "C2", "mortgage applied", 200_000),
    product("2026-01-11 09:00", "C2", "mortgage approved", 200_000),
    product("2026-01-05 09:00", "C3", "account opened"),
    product("2026-01-11 09:00", "C5", "card opened"),
    product("2026-01-25 09:00", "C5", "loan approved", 5_000),
]
TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_marketing_events": MARKETING,
    "raw_product_events": PRODUCTS,
}


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return store(tmp_path_factory.mktemp("raw"), **TABLES)


@pytest.fixture(scope="module")
def mart(spark, raw, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("mart"))
    build_mart(spark, raw, root)
    return root


@pytest.fixture(scope="module")
def kpis(spark, mart):
    return catalog.FUNNEL_KPIS_DAILY.read(spark, mart)


def test_daily_fact_counts_all_events_including_unknown_customers(spark, mart):
    assert_rows(
        catalog.FACT_MARKETING_DAILY.read(spark, mart),
        [
            ("20251231", "CMP01", "ch_web", 1, 0, 0, to_decimal("0.002")),
            ("20260101", "CMP01", "ch_web", 0, 1, 0, to_decimal("0.25")),
            ("20260103", "CMP01", "ch_web", 0, 0, 2, 5),
            ("20260104", "CMP01", "ch_web", 1, 0, 0, to_decimal("0.002")),
            ("20260104", "CMP05", "ch_web", 0, 0, 1, to_decimal("2.5")),
            ("20260104", "CMP07", "ch_app", 0, 0, 2, 0),
            ("20260104", "CMP07", "ch_branch", 0, 0, 1, 0),
        ],
    )


def test_funnel_takes_campaign_and_channel_from_same_lead(spark, mart):
    def make_row(customer_id, days, campaign=None, channel=None):
        return (
            customer_id,
            *(day and f"202601{day:02d}" for day in days),
            campaign,
            channel,
        )

    assert_rows(
        catalog.FACT_FUNNEL_CUSTOMER.read(spark, mart),
        [
            make_row("C1", [3, 5, 5, 20, 25, None, None], "CMP01", "ch_web"),
            make_row("C2", [4, 5, None, None, None, 20, 11], "CMP05", "ch_web"),
            make_row("C3", [None, 5, None, None, None, None, None]),
            make_row("C4", [None] * 7),
            make_row("C5", [4, None, 11, None, 25, None, None], "CMP07", "ch_branch"),
        ],
    )


def test_stages_are_attributed_to_first_lead_date(kpis):
    assert_rows(
        kpis,
        [
            ("20260103", "CMP01", "ch_web", 1, 1, 1, 1, 1, 0, 0),
            ("20260104", "CMP05", "ch_web", 1, 1, 0, 0, 0, 1, 1),
            ("20260104", "CMP07", "ch_branch", 1, 0, 1, 0, 1, 0, 0),
            (None, None, None, 0, 1, 0, 0, 0, 0, 0),
        ],
    )


def test_weeks_start_on_sunday_and_are_zero_based(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE '1990-01-01', DATE '2040-12-31'))"
    )
    weeks = dict(
        collect_sorted_tuples(
            dimensions.build_date_dimension(dates_df).select("date", "week")
        )
    )
    year_boundary_dates = date(2025, 12, 31), date(2026, 1, 3), date(2026, 1, 4)
    assert [weeks[day] for day in year_boundary_dates] == [52, 0, 1]
    assert all(week == int(f"{day:%U}") for day, week in weeks.items())


def test_overview_includes_customers_without_a_lead(kpis):
    assert_rows(reports.kpi_overview(kpis), [(3, 3, 2, 2, 1)])


@pytest.mark.parametrize(
    "rate, overall, of_cmp07",
    [
        (domain.LEAD_TO_ACCOUNT, 2 / 3, 0.0),
        (domain.LEAD_TO_ACCOUNT_GROSS, 1.0, 0.0),
        (domain.ACCOUNT_TO_CARD, 2 / 3, None),
        (domain.LOAN_APPROVAL, 2.0, None),
        (domain.MORTGAGE_APPROVAL, 1.0, None),
    ],
)
def test_rates_are_uncapped_and_null_for_zero_denominator(
    kpis, rate, overall, of_cmp07
):
    assert_rows(reports.rate_by(kpis, rate).select(rate.column), [(overall,)])
    campaign_rate_df = reports.rate_by(kpis, rate, view=View(campaigns=["CMP07"]))
    assert_rows(campaign_rate_df.select(rate.column), [(of_cmp07,)])


@pytest.mark.parametrize(
    "view, leads, accounts",
    [
        (View(channels=["web"]), 2, 2),
        (View(first_day=date(2026, 1, 4)), 2, 1),
        (View(last_day=date(2026, 1, 3)), 1, 1),
        (View(campaigns=["CMP01", "CMP07"], channels=["branch"]), 1, 0),
        (View(campaigns=[]), 0, 0),
    ],
)
def test_dashboard_filters_apply_to_first_lead(kpis, view, leads, accounts):
    overview_df = reports.kpi_overview(kpis, view)
    assert_rows(overview_df.select("leads", "accounts_opened"), [(leads, accounts)])


def test_top_campaigns_are_sorted_by_rank(spark, mart, kpis):
    top_df = reports.campaign_performance(
        kpis, catalog.DIM_CAMPAIGN.read(spark, mart), top=2
    )
    ranking = [(row.position, row.campaign_id, row.source) for row in top_df.collect()]
    assert ranking == [(1, "CMP01", "meta"), (2, "CMP05", "email")]


def test_segment_counts_do_not_fan_out_on_duplicate_ids(spark, mart):
    funnel_df = catalog.FACT_FUNNEL_CUSTOMER.read(spark, mart)
    customers_df = catalog.DIM_CUSTOMER.read(spark, mart)
    report_df = reports.segments_of_mart(
        funnel_df.union(funnel_df), customers_df.union(customers_df)
    )
    segments_df = report_df.filter("attribute = 'segment'").select(
        "attribute_value", "customers", "leads"
    )
    assert_rows(segments_df, [("mass", 6, 2), ("affluent", 4, 4)])


def test_quality_checks_write_all_results_before_raising(spark, raw, mart, tmp_path):
    def read_results(name):
        return spark.read.parquet(table_path(str(tmp_path), name))

    with pytest.raises(QualityError) as exc_info:
        run_checks(spark, raw, mart, str(tmp_path))

    assert_rows(
        read_results("approvals_without_application").select(
            "customer_id", "product_family"
        ),
        [("C2", "mortgage"), ("C5", "loan")],
    )
    assert_rows(read_results("cards_without_account"), [("C5", at("2026-01-11 09:00"))])
    assert_rows(
        read_results("conversions_over_100")
        .filter("level = 'campaign'")
        .drop("date_id", "channel_id"),
        [
            ("campaign", "CMP07", metric, 1, 0)
            for metric in ("account_to_card", "loan_approval")
        ],
    )
    assert_rows(read_results("reconcile"), [("leads", 4, 3, False)])
    assert_rows(
        read_results("stage_dates_out_of_order"),
        [("C2", "mortgage_applied", "mortgage_approved", "20260120", "20260111")],
    )
    assert_rows(
        read_results(CHECK_RESULTS_TABLE).drop("passed"),
        exc_info.value.violations.items(),
    )


def test_reconcile_detects_stale_mart(spark, raw, mart, kpis):
    late_click = touch("2026-01-09", "C1", "click", cost="1e-9")
    marketing_df = create_dataframe(
        spark, catalog.RAW_MARKETING, [*MARKETING, late_click]
    )
    current_raw = catalog.read_raw(spark, raw)._replace(marketing=marketing_df)
    fact_dfs = catalog.read(
        spark, mart, catalog.FACT_MARKETING_DAILY, catalog.FACT_FUNNEL_CUSTOMER
    )
    mismatches_df = (
        quality.reconcile(current_raw, *fact_dfs, kpis)
        .filter("NOT ok")
        .select("metric")
    )
    assert_rows(mismatches_df, [("clicks",), ("cost",), ("leads",)])


def test_key_constraints_detect_missing_and_duplicate_dimension_keys(spark, mart):
    tables = {table.name: table.read(spark, mart) for table in catalog.MART_TABLES}
    tables["dim_campaign"] = tables["dim_campaign"].replace("CMP07", "CMP01")
    assert_rows(
        integrity.check_key_constraints(tables).filter("failing_rows > 0"),
        [
            ("dim_campaign", "unique", 1),
            ("fact_marketing_daily", "campaign_id", 2),
            ("fact_funnel_customer", "first_campaign_id", 1),
            ("funnel_kpis_daily", "campaign_id", 1),
        ],
    )


def test_missing_required_value_leaves_the_mart_untouched(spark, mart, tmp_path):
    events_with_null = [*MARKETING, touch("2026-01-09", "C1", "click", device=None)]
    invalid_raw_dir = store(
        tmp_path, **{**TABLES, "raw_marketing_events": events_with_null}
    )
    mtimes_before = get_file_mtimes(mart)
    with pytest.raises(MissingValueError, match="1 in device"):
        build_mart(spark, invalid_raw_dir, mart)
    assert get_file_mtimes(mart) == mtimes_before


def test_rebuild_fully_overwrites_every_table(spark, awkward, raw, mart, tmp_path):
    build_mart(spark, awkward, str(tmp_path))
    build_mart(spark, raw, str(tmp_path))
    assert_rows(
        describe_mart(spark, str(tmp_path)),
        collect_sorted_tuples(describe_mart(spark, mart)),
    )
