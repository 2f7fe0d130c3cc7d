"""Boundary tests with hand-computed expected results: ties, thresholds and retries."""

import pytest

from leadtrail.operators.reports import View
from leadtrail.plans import (
    adoption,
    attribution,
    incremental,
    loading,
    models,
    quality,
    reports,
)
from tests.builders import (
    archive_rows,
    at,
    change,
    customer,
    day,
    feed_record,
    holdout_assignment,
    product,
    store,
    touch,
)
from tests.comparison import assert_rows

OPENING_TS = "2025-01-15 12:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given source tables and runs a query on them."""

    def run_query(query, *args, **tables):
        return query(spark, store(tmp_path, **tables), *args)

    return run_query


def accounts(*customer_ids, when=OPENING_TS):
    return [product(when, cust_id, "account opened") for cust_id in customer_ids]


def test_last_touch_includes_opening_timestamp_and_breaks_ties(run):
    touches = [
        touch("2025-01-01", "A", "lead", "FIRST"),
        touch(OPENING_TS, "A", "click", "Y", "app"),
        touch(OPENING_TS, "A", "click", "X", "web"),
        touch(OPENING_TS, "A", "impression", "A"),
        touch(f"{OPENING_TS}:01", "B", "lead", "LATE"),
    ]
    openings = accounts("A", "B") + accounts("B", when="2025-02-01")
    tables = {"raw_marketing_events": touches, "raw_product_events": openings}
    assert_rows(
        run(attribution.last_touch_attribution, **tables),
        [
            ("A", at(OPENING_TS), at(OPENING_TS), "X", "ch_web", "FIRST"),
            ("B", at(OPENING_TS), None, None, None, "LATE"),
        ],
    )


def test_multi_touch_credit_is_weighted_by_position_and_time_decay(run):
    times = {
        "X": "2025-01-01 12:00",
        "Y": "2025-01-08 12:00",
        "Z": OPENING_TS,
        "-": f"{OPENING_TS}:01",
    }
    touches = [touch(times[campaign], "A", "click", campaign) for campaign in "XYYZ-"]
    touches += [touch(OPENING_TS, "B", "lead", campaign) for campaign in "XZ"]
    tables = {"raw_marketing_events": touches, "raw_product_events": accounts("A", "B")}
    assert_rows(
        run(attribution.multi_touch_attribution, **tables),
        [
            ("X", "ch_web", 2, 2, 0.75, 0.9, 1 / 9 + 0.5),
            ("Y", "ch_web", 2, 1, 0.5, 0.2, 4 / 9),
            ("Z", "ch_web", 2, 2, 0.75, 0.9, 4 / 9 + 0.5),
        ],
    )


def test_shapley_values_for_two_sources(run):
    """The coalition values are 1 for google alone, 0 for meta alone and 2/3 for both."""
    exposures = [
        ("A", "google"),
        ("B", "meta"),
        ("C", "google"),
        ("C", "meta"),
        ("D", "radio"),
    ]
    touches = [
        touch(OPENING_TS, cust_id, "click", source=source)
        for cust_id, source in exposures
    ]
    touches.append(touch(f"{OPENING_TS}:01", "A", "click", source="email"))
    tables = {
        "raw_marketing_events": touches,
        "raw_product_events": accounts("A", "C", "D"),
    }
    zero_credit_rows = [
        (source, 0, 0, 0.0) for source in ("email", "seo", "branch_referral")
    ]
    assert_rows(
        run(attribution.shapley_attribution, **tables),
        [("google", 2, 2, 5 / 6), ("meta", 2, 1, -1 / 6), *zero_credit_rows],
    )


def test_paths_collapse_consecutive_duplicates_and_keep_last_five_steps(run):
    touches = [
        touch(f"2025-01-0{n}", "A", "click", source=x)
        for n, x in enumerate("abbcdea", 1)
    ]
    touches += [
        touch(OPENING_TS, cust_id, "click", source=x) for cust_id in "BC" for x in "ba"
    ]
    touches.append(touch(f"{OPENING_TS}:01", "B", "click", source="z"))
    tables = {"raw_marketing_events": touches, "raw_product_events": accounts("B")}
    assert_rows(
        run(attribution.conversion_paths, **tables),
        [("b > c > d > e > a", 1, 0, 0.0), ("a > b", 2, 1, 0.5)],
    )


def test_ordered_funnel_allows_equal_timestamps_but_not_out_of_order_steps(run):
    touches = [
        touch(OPENING_TS, cust_id, step)
        for cust_id in "AB"
        for step in ("impression", "lead")
    ]
    touches += [
        touch(OPENING_TS, "A", "click"),
        touch("2025-01-15 11:59:59", "B", "click"),
    ]
    events = [*accounts("A", "B"), product("2025-01-15 11:59:59", "A", "card opened")]
    assert_rows(
        run(
            attribution.ordered_funnel,
            raw_marketing_events=touches,
            raw_product_events=events,
        ),
        [("ch_web", "mobile", 2, 1, 1, 1, 0)],
    )


@pytest.mark.parametrize("copies", [1, 10], ids=["ordinary id", "hot id"])
def test_session_continues_across_thirty_minute_gap_and_midnight(run, copies):
    times = [
        "01 23:15",
        "01 23:45",
        "02 00:15",
        "02 00:45:01",
        "02 23:45",
        "03 00:15:01",
    ]
    times = [at(f"2025-01-{ts}") for ts in times]
    touches = [
        touch(ts, "A", "click", campaign, cost=1)
        for ts, campaign in zip(times, "XYXXXX")
    ]
    later_sessions = [("A", ts, ts, copies, copies, 0, 1, copies) for ts in times[3:]]
    assert_rows(
        run(attribution.marketing_sessions, raw_marketing_events=touches * copies),
        [
            ("A", times[0], times[2], 3 * copies, 3 * copies, 0, 2, 3 * copies),
            *later_sessions,
        ],
    )


@pytest.mark.parametrize("copies", [1, 10], ids=["ordinary id", "hot id"])
def test_click_matches_impression_within_inclusive_two_hour_window(run, copies):
    shown_at = at("2025-01-01 10:00")
    matches = {
        "09:59:59": None,
        "10:00:00": shown_at,
        "12:00:00": shown_at,
        "12:00:01": None,
    }
    touches = [
        touch(shown_at, "A", "impression"),
        touch("2025-01-01 11:00", "A", "impression", "X"),
    ]
    touches += [touch(f"2025-01-01 {time}", "A", "click") for time in matches]
    assert_rows(
        run(attribution.click_impression_match, raw_marketing_events=touches * copies),
        [("A", "CMP01", at(f"2025-01-01 {t}"), None, x) for t, x in matches.items()]
        * copies,
    )


def test_frequency_counts_impressions_strictly_before_lead_with_open_ended_top_bucket(
    run,
):
    touches = [
        touch(OPENING_TS, "A", "lead"),
        touch(OPENING_TS, "A", "impression", cost=9),
    ]
    for cust_id, count in {"A": 2, "B": 19, "C": 20, "D": 21}.items():
        touches += [touch("2025-01-01", cust_id, "impression", cost=1)] * count
    assert_rows(
        run(attribution.frequency_response, raw_marketing_events=touches),
        [
            ("CMP01", 2, 1, 1, 1.0, 2),
            ("CMP01", 19, 1, 0, 0.0, 19),
            ("CMP01", 20, 2, 0, 0.0, 41),
        ],
    )


def test_approval_at_retry_timestamp_is_matched_to_retry(run):
    first_ts = at("2025-01-01")
    retry_ts = at("2025-01-05")
    events = [
        product("2024-12-31", "A", "loan approved", 1),
        *(product(first_ts, "A", "loan applied", amount) for amount in (10, 20, None)),
        product(retry_ts, "A", "loan applied"),
        *(product(retry_ts, "A", "loan approved", amount) for amount in (5, 7)),
        product("2025-01-06", "A", "loan approved", 99),
    ]
    assert_rows(
        run(adoption.application_outcomes, raw_product_events=events),
        [
            ("A", "loan", first_ts, 1, 20, None, None),
            ("A", "loan", retry_ts, 2, None, retry_ts, 7),
        ],
    )


def test_application_stays_open_until_end_date_or_thirty_day_expiry(run):
    events = [
        product("2025-01-01 23:00", "A", "loan applied", 10),
        product("2025-01-02 01:00", "A", "loan applied", 20),
        product("2025-01-04 23:00", "A", "loan approved"),
        product("2025-01-01", "B", "mortgage applied"),
        *accounts("C", when="2025-03-01"),
    ]
    open_loans = [("2025-01-01", 10, 0), ("2025-01-02", 20, 0), ("2025-01-03", 20, 1)]
    loans = [("loan", day(as_of), 1, amount, age) for as_of, amount, age in open_loans]
    mortgages = [
        ("mortgage", day(f"2025-01-{age + 1:02}"), 1, 0, age) for age in range(30)
    ]
    backlog_df = run(adoption.open_application_backlog, raw_product_events=events)
    assert_rows(backlog_df, loans + mortgages)


def test_conversion_horizon_includes_last_day(run):
    openings = {
        "A": "2025-01-18 23:59",
        "B": "2025-01-19",
        "C": "2025-01-10",
        "Z": "2025-01-25",
    }
    curve_df = run(
        adoption.cohort_conversion_curve,
        raw_customers=[customer(cust_id) for cust_id in "AABC"],
        raw_marketing_events=[
            touch("2025-01-11", cust_id, "lead") for cust_id in "ABCZ"
        ],
        raw_product_events=[
            product(ts, cust_id, "account opened") for cust_id, ts in openings.items()
        ],
    )
    horizons = [
        (7, 1, True),
        (14, 2, True),
        *((days, 2, False) for days in (30, 60, 90, 150)),
    ]
    assert_rows(
        curve_df,
        [(day("2025-01-05"), x, 3, n, 0, 0, 0, mature) for x, n, mature in horizons],
    )


def test_survival_censors_open_leads_and_excludes_preexisting_accounts(run):
    leads = {
        "A": "2025-01-10 12:00",
        "B": "2025-01-10",
        "C": "2025-01-13",
        "D": "2025-01-10",
    }
    openings = {"A": "2025-01-10 08:00", "B": "2025-01-15", "E": "2025-01-09"}
    curve_df = run(
        adoption.time_to_account_survival,
        raw_customers=[customer(cust_id) for cust_id in "ABCDE"],
        raw_marketing_events=[
            touch(leads.get(cust_id, "2025-01-10"), cust_id, "lead")
            for cust_id in "ABCDE"
        ],
        raw_product_events=[
            product(ts, cust_id, "account opened") for cust_id, ts in openings.items()
        ],
    )
    assert_rows(
        curve_df,
        [
            ("ch_web", 0, 4, 1, 0, 0.75),
            ("ch_web", 2, 3, 0, 1, 0.75),
            ("ch_web", 5, 2, 1, 1, 0.375),
        ],
    )


CHANGES = [
    change(1, "2025-04-01", "update", "A"),
    change(3, "2025-04-02", "update", "A", segment="affluent"),
    change(2, "2025-04-02", "update", "A", segment="overruled"),
    change(4, "2025-04-03", "delete", "A"),
    change(5, "2025-04-04", "insert", "A", segment="affluent"),
]


def test_identical_reinsert_after_delete_creates_new_scd2_version(run):
    tables = {"raw_customers": [customer("A")], "customer_changes": CHANGES}
    history_df = run(incremental.dim_customer_history, **tables)
    assert_rows(
        history_df.select("version", "segment", "valid_from", "valid_to", "is_current"),
        [
            (1, "mass", None, at("2025-04-02"), False),
            (2, "affluent", at("2025-04-02"), at("2025-04-03"), False),
            (3, "affluent", at("2025-04-04"), None, True),
        ],
    )


def test_customer_change_applies_to_events_with_same_timestamp(run):
    segments = {"01 23:59:59": "mass", "02": "affluent", "03": None, "04": "affluent"}
    spend_df = run(
        incremental.spend_by_segment_at_event,
        raw_customers=[customer("A")],
        raw_marketing_events=[
            touch(f"2025-04-{time}", "A", "lead", cost=2) for time in segments
        ],
        customer_changes=CHANGES,
    )
    assert_rows(
        spend_df,
        [(day(f"2025-04-{t[:2]}"), name, 1, 1, 2) for t, name in segments.items()],
    )


def test_record_is_late_only_when_delay_exceeds_24_hours(run):
    times = [
        "2025-04-02 00:00:00.5",
        "2025-04-01 23:00",
        "2025-04-01",
        "2025-03-31 23:59:59",
    ]
    feed = [
        feed_record(n, "2025-04-02", touch(ts, "A", "click"))
        for n, ts in enumerate(times)
    ]
    feed.append(feed_record(0, "2025-04-09", touch("2025-01-01", "A", "click")))
    assert_rows(
        run(quality.late_arrival_report, new_marketing_events=feed),
        [("marketing", day("2025-04-02"), 4, 1, 1, 3, 3600, 86_401, 86_401)],
    )


def test_weekly_trend_lookback_includes_filtered_out_weeks(run):
    days = [
        "2024-12-14",
        "2024-12-15",
        "2025-01-04",
        "2025-01-04",
        "2025-01-05",
        "2025-01-19",
    ]
    touches = [touch(event_date, "A", "lead", cost=1) for event_date in days]
    touches.append(touch("2025-01-04", "A", "lead", channel="app", cost=50))
    filters = View(channels=["web"], first_day=day("2025-01-05"))
    trend_df = run(reports.weekly_campaign_trend, filters, raw_marketing_events=touches)
    lookback_columns = "previous_leads", "lead_growth", "leads_4_weeks", "cost_to_date"
    assert_rows(
        trend_df.select("week_start", *lookback_columns),
        [(day("2025-01-05"), 2, -0.5, 4, 5), (day("2025-01-19"), 0, None, 4, 6)],
    )


def test_spend_is_anomalous_above_three_times_baseline_from_filtered_out_days(run):
    costs = {f"2025-01-0{number}": 10 for number in range(1, 8)}
    costs |= {"2025-01-29": 30, "2025-01-30": 31, "2025-02-01": 900}
    touches = [
        touch(event_date, "A", "click", cost=cost) for event_date, cost in costs.items()
    ]
    filters = View(first_day=day("2025-01-29"))
    anomalies_df = run(
        reports.campaign_spend_anomalies, filters, raw_marketing_events=touches
    )
    assert_rows(
        anomalies_df.select("cost", "baseline_days", "baseline_cost", "is_anomaly"),
        [(30, 7, 10, False), (31, 7, 10, True), (900, 6, None, False)],
    )


def test_only_files_that_would_load_the_same_rows_are_duplicates(run):
    header = "event_ts,customer_id,product_family,event_type,amount"
    line_a, line_b = (f"2025-01-01 10:00:00,{cust_id},card,opened," for cust_id in "AB")
    files = {
        "a_bad_header": ["oops", line_a, line_b],
        "b_corrected": [header, line_a, line_b],
        "c_blank_line": [header, "", line_a + "\r", "cut short", line_b],
        "d_lines_twice": [header, line_a, line_a, line_a, line_b],
        "e_nothing": [header],
        "f_nothing": [header],
    }
    assert_rows(
        run(loading.duplicate_deliveries, product_csv_lines=archive_rows(files)),
        [("product", "c_blank_line", "b_corrected", 2)],
    )


def test_holdout_trial_uses_first_assignment_and_720_hour_conversion_window(run):
    start = "2025-01-01"
    assignments = [
        holdout_assignment(n, start, cust_id, "X", cust_id in "CD")
        for n, cust_id in enumerate("ABCD", 1)
    ]
    assignments += [
        holdout_assignment(9, start, "A", "X", True),
        holdout_assignment(5, "2025-01-31", "A", "Y", False),
    ]
    openings = {
        "A": "2025-01-31",
        "B": start,
        "C": "2025-01-31 00:00:01",
        "D": "2025-01-02",
    }
    events = [
        product(ts, cust_id, "account opened") for cust_id, ts in openings.items()
    ]
    events += accounts("C", when="2024-12-31 23:59:59")
    assert_rows(
        run(
            models.holdout_trial_results,
            trial_assignments=assignments * 2,
            trial_product_events=events,
        ),
        [
            ("X", 2, 2, 2, 1, 1, 0.5, 1.0, 0.125**0.5),
            ("Y", 1, 0, 1, 0, 0, None, None, None),
        ],
    )
