"""Sketch estimates must match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from leadtrail.operators.sketches import QUANTILES
from leadtrail.plans import estimates, load_equivalent_sql
from leadtrail.sources.catalog import RAW_TABLES, TEXT
from tests.comparison import records, sql_records, collect_sorted_tuples


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_campaign_reach_at_every_grouping_level(case):
    spark, data_dir = case
    ids_by_group = defaultdict(list)
    for row in sql_records(
        data_dir, "FROM raw_marketing_events WHERE event_type = 'impression'"
    ):
        campaign = row["campaign_id"]
        month = f"{row['event_ts']:%Y%m}"
        ids_by_group["campaign_month", campaign, month].append(row["customer_id"])
        ids_by_group["campaign", campaign, None].append(row["customer_id"])
        ids_by_group["month", None, month].append(row["customer_id"])
        ids_by_group["total", None, None].append(row["customer_id"])

    actual = collect_sorted_tuples(estimates.approx_campaign_reach(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(ids_by_group.keys())
    for *key, impressions, reach in actual:
        assert impressions == len(ids_by_group[tuple(key)]) and is_close(
            reach, len(set(ids_by_group[tuple(key)]))
        )


def test_rolling_reach(case):
    spark, data_dir = case
    ids_by_group = defaultdict(list)
    for row in sql_records(data_dir, load_equivalent_sql("dated_marketing")):
        ids_by_group[f"ch_{row['channel']}", row["event_date"]].append(
            row["customer_id"]
        )

    actual = collect_sorted_tuples(estimates.approx_rolling_reach(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(ids_by_group.keys())
    for channel, day, event_count, *reach_estimates in actual:
        assert event_count == len(ids_by_group[channel, day])
        for window_days, reach in zip((7, 28), reach_estimates):
            daily_ids = [
                ids_by_group[channel, day - timedelta(days=offset)]
                for offset in range(window_days)
            ]
            assert is_close(reach, len(set().union(*daily_ids)))


def test_quantiles_are_observed_values_within_rank_error(case):
    spark, data_dir = case
    amounts = defaultdict(list)
    for row in sql_records(
        data_dir,
        f"""FROM raw_product_events JOIN ({load_equivalent_sql("distinct_customers")}) USING (customer_id)
        WHERE product_family IN ('loan', 'mortgage') AND event_type IN ('applied', 'approved')
        AND amount IS NOT NULL ORDER BY amount""",
    ):
        amounts[row["product_family"], row["event_type"], row["segment"]].append(
            row["amount"]
        )

    actual = records(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == len(amounts)
    for row in actual:
        group = amounts[row["product_family"], row["event_type"], row["segment"]]
        assert row["amounts"] == len(group)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(group, row[name]) + 1, bisect_right(group, row[name]) + 1
            )
            assert any(
                abs(r - quantile * len(group)) <= 0.0005 * len(group) + 1 for r in ranks
            )


def assert_heavy_hitters(spark, data_dir):
    events = sql_records(data_dir, "SELECT customer_id FROM raw_marketing_events")
    counts = Counter(row["customer_id"] for row in events)
    total_events = counts.total()
    actual = collect_sorted_tuples(estimates.approx_heavy_customers(spark, data_dir))
    assert {
        customer_id for customer_id, n in counts.items() if n >= total_events / 1000
    } <= {row[0] for row in actual}
    for customer_id, estimate, reported_total in actual:
        assert (
            reported_total == total_events
            and counts[customer_id] >= total_events / 2000
        )
        assert abs(estimate - counts[customer_id]) <= total_events / 4000


def test_heavy_hitters(case):
    assert_heavy_hitters(*case)


def test_heavy_hitters_with_more_ids_than_counters(spark, samples):
    assert_heavy_hitters(spark, str(samples / "sf0.1"))


def test_column_profile(case):
    spark, data_dir = case
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(estimates.raw_column_profile(spark, data_dir))
    }
    assert len(profiles) == 18
    for table in RAW_TABLES:
        rows = sql_records(data_dir, f"FROM {table.name}")
        for column in table.columns:
            values = [row[column] for row in rows if row[column] is not None]
            text_stats = [None] * 3
            if column in table.columns_of(TEXT):
                padded_count = sum(value != value.strip(" ") for value in values)
                text_stats = [
                    values.count(""),
                    padded_count,
                    max(map(len, values), default=None),
                ]
            *exact_stats, approx_distinct = profiles[table.name, column]
            assert exact_stats == [len(rows), len(rows) - len(values), *text_stats]
            assert is_close(approx_distinct, len(set(values)))
