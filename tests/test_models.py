"""Models must beat baselines on holdout data, recover synthetic effects, and avoid data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadtrail.models import budget, clusters, forecast, lift, propensity
from leadtrail.plans import models, load_equivalent_sql
from leadtrail.sources.catalog import (
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_PRODUCTS,
    read_raw,
)
from leadtrail.sources.tables import table_path
from tests.builders import at, customer, create_dataframe, product, touch
from tests.comparison import assert_rows, connect_duckdb, records, collect_sorted_tuples

LEADS_SQL = f"""
    SELECT customer_id, event_ts AS first_lead_ts, EXISTS (
        FROM raw_product_events AS later
        WHERE later.customer_id = touch.customer_id AND product_family = 'account'
          AND later.event_type = 'opened'
          AND later.event_ts BETWEEN touch.event_ts AND touch.event_ts + INTERVAL 720 HOUR
    ) AS converted, channel
    FROM ({load_equivalent_sql("first_lead_events")}) AS touch SEMI JOIN raw_customers USING (customer_id)
"""
APPLICATIONS_SQL = f"""
    SELECT customer_id, product_family, applied_ts, EXISTS (
        FROM raw_product_events AS later
        WHERE later.customer_id = asked.customer_id AND later.product_family = asked.product_family
          AND event_type = 'approved'
          AND event_ts BETWEEN applied_ts AND applied_ts + INTERVAL 720 HOUR
    ) AS approved, segment
    FROM ({load_equivalent_sql("credit_applications")}) AS asked
    JOIN ({load_equivalent_sql("distinct_customers")}) USING (customer_id)
    WHERE attempt = 1
"""

# Each scoring query and the SQL for its examples, whose last three columns are the timestamp,
# label and baseline feature.
SCORERS = {
    "lead_conversion": (models.lead_conversion_scores, LEADS_SQL),
    "approval": (models.approval_scores, APPLICATIONS_SQL),
}


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("name", SCORERS)
@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_every_new_example_has_score_and_correct_label(
    request, skewed_spark, name, folder
):
    (plan, sql), data_dir = SCORERS[name], request.getfixturevalue(folder)
    examples = connect_duckdb(data_dir).sql(sql)
    expected = examples.filter(f"{examples.columns[-3]} >= '2025-02-01'").select(
        *examples.columns[:-1]
    )
    scored = plan(skewed_spark, data_dir).toArrow()
    assert_rows(
        scored.drop_columns("score"), collect_sorted_tuples(expected.to_arrow_table())
    )
    assert all(0 < score < 1 for score in scored["score"].to_pylist())


@pytest.mark.parametrize(
    "name, margin", [("lead_conversion", 0.02), ("approval", 0.04)]
)
def test_scores_are_calibrated_and_beat_single_feature_baseline(
    spark, large, tmp_path, name, margin
):
    plan, sql = SCORERS[name]
    examples = connect_duckdb(large).sql(sql).to_arrow_table().to_pandas()
    time_col, label_col, feature_col = examples.columns[-3:]
    baseline_rates = (
        examples[examples[time_col] < "2025-01-01"]
        .groupby(feature_col)[label_col]
        .mean()
    )
    scored = plan(spark, large, str(tmp_path)).toArrow().to_pandas().merge(examples)
    holdout = scored[scored[time_col] < "2025-03-01"]

    model_auc = auc(holdout[label_col], holdout.score)
    assert (
        model_auc
        >= auc(holdout[label_col], holdout[feature_col].map(baseline_rates).fillna(0.5))
        + margin
    )
    assert holdout.score.mean() == pytest.approx(holdout[label_col].mean(), abs=0.05)
    (report,) = records(
        spark.read.parquet(table_path(str(tmp_path), f"{name}_quality"))
    )
    assert report["cases"] == len(holdout) and report["auc"] == pytest.approx(
        model_auc, abs=1e-3
    )


def test_lead_features_do_not_leak_future_events(skewed_spark, awkward):
    customers, *events = read_raw(skewed_spark, awkward)
    examples = propensity.build_lead_examples(customers, *events).drop("converted")
    cutoffs = examples.select(
        "customer_id", F.col("first_lead_ts").alias("until")
    ).checkpoint()
    past_events = [
        df.join(cutoffs, "customer_id").where("event_ts <= until").drop("until")
        for df in events
    ]
    assert_rows(
        propensity.build_lead_examples(customers, *past_events).drop("converted"),
        collect_sorted_tuples(examples),
    )


def test_next_product_scores_beat_family_base_rates_without_leakage(spark, sample):
    expected = connect_duckdb(sample).sql(f"""
        SELECT customer_id, family, coalesce(taken <= '2025-03-30', false)
        FROM (
            SELECT *, unnest(['card', 'loan', 'mortgage']) AS family,
                   unnest([card_opened, loan_applied, mortgage_applied]) AS taken
            FROM ({load_equivalent_sql("listed_journeys")})
        )
        WHERE account_opened < '2025-03-01' AND (taken IS NULL OR taken >= '2025-03-01')
    """)
    scored = models.next_product_scores(spark, sample)
    assert_rows(scored.drop("score"), collect_sorted_tuples(expected.to_arrow_table()))

    scored_pdf = scored.toArrow().to_pandas()
    baseline_rates = scored_pdf.groupby("product_family").taken_up.transform("mean")
    assert (
        auc(scored_pdf.taken_up, scored_pdf.score)
        >= auc(scored_pdf.taken_up, baseline_rates) + 0.1
    )

    customers, *events = read_raw(spark, sample)
    past_events = [df.where("event_ts < '2025-03-01'") for df in events]
    scored_from_past = propensity.next_product_scores(
        customers, *past_events, models.OFFER_DATE
    )
    assert collect_sorted_tuples(
        scored_from_past.drop("taken_up")
    ) == collect_sorted_tuples(scored.drop("taken_up"))


def test_clusters_are_compact_deterministic_and_profiled(spark, sample, tmp_path):
    members = models.customer_clusters(spark, sample, str(tmp_path))
    members_pdf = members.toArrow().to_pandas()
    log_features = np.log1p(members_pdf[list(clusters.FEATURE_COLUMNS)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(members_pdf.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == members_pdf.cluster).all()
    assert squared_distances.min(axis=1).sum() <= 0.4 * (points**2).to_numpy().sum()
    assert_rows(models.customer_clusters(spark, sample), collect_sorted_tuples(members))
    profiles = spark.read.parquet(table_path(str(tmp_path), "cluster_profiles"))
    assert_rows(
        profiles.select("cluster", "customers"),
        members_pdf.cluster.value_counts().items(),
    )


def test_clustered_customers_have_exact_feature_counts(case):
    spark, data_dir = case
    expected = connect_duckdb(data_dir).sql("""
        SELECT customer_id, count(campaign_id) FILTER (event_type = 'impression'),
               count(campaign_id) FILTER (event_type = 'click'),
               count(campaign_id) FILTER (event_type = 'lead'), count(DISTINCT product_family)
        FROM (SELECT DISTINCT customer_id FROM raw_customers)
        LEFT JOIN (FROM raw_marketing_events UNION ALL BY NAME FROM raw_product_events)
        USING (customer_id) GROUP BY customer_id
    """)
    members = models.customer_clusters(spark, data_dir)
    assert_rows(
        members.drop("cluster"), collect_sorted_tuples(expected.to_arrow_table())
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_few_distinct_points_each_get_a_cluster(spark, distinct_points):
    constant_features = {name: F.lit(3) for name in clusters.FEATURE_COLUMNS}
    features = spark.range(500).withColumns(constant_features)
    features = features.withColumn("clicks", F.least("id", F.lit(distinct_points - 1)))
    members = clusters.segment_customers(features).members
    assert_rows(
        members.select("clicks", "cluster").distinct(),
        enumerate(range(distinct_points)),
    )


def test_outliers_get_their_own_clusters(spark):
    """The input has 6,000 densely packed points with two customers each, plus five outliers."""
    row_id = F.col("id")
    inliers = spark.range(12_000).withColumns(
        {"impressions": 10**6 + row_id % 6000, "clicks": F.lit(0)}
    )
    outliers = spark.range(1, 6).withColumns(
        {"impressions": F.lit(0), "clicks": F.pow(100, row_id).cast("long")}
    )
    features = inliers.union(outliers).withColumns(
        {"leads": F.lit(0), "product_families": F.lit(0)}
    )
    sizes = clusters.segment_customers(features).clusters.select("customers")
    assert_rows(sizes, [(12_000,), *[(1,)] * 5])


def test_clustering_warns_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    features = spark.range(500).withColumns(
        dict.fromkeys(clusters.FEATURE_COLUMNS, F.col("id"))
    )
    with pytest.warns(UserWarning, match="not converged"):
        clusters.segment_customers(features)


def test_forecast_uses_long_term_history(spark):
    def forecast_total(days):
        events = create_dataframe(
            spark, RAW_MARKETING, [touch(day, "A", "lead") for day in days]
        )
        predictions = forecast.daily_lead_forecast(events, date(2025, 3, 18))
        return predictions.agg(F.sum("forecast_leads")).first()[0]

    base_days = ["2024-10-01", "2025-03-10", "2025-03-17"]
    assert forecast_total(base_days + ["2024-10-20"] * 50) > forecast_total(base_days)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    events = RAW_MARKETING.read(spark, sample)
    daily_counts = (
        events.where("event_type = 'lead'")
        .groupBy("channel", F.to_date("event_ts"))
        .count()
    )
    leads = {
        (f"ch_{channel}", day): count
        for channel, day, count in collect_sorted_tuples(daily_counts)
    }
    predictions = models.daily_lead_forecast(spark, sample)

    error = naive_error = 0
    for channel, day, actual, predicted in collect_sorted_tuples(predictions):
        weeks_back = (day - models.FORECAST_START).days // 7 + 1
        assert actual == leads.get((channel, day), 0) and predicted >= 0
        error += abs(actual - predicted)
        naive_error += abs(
            actual - leads.get((channel, day - timedelta(weeks=weeks_back)), 0)
        )
    assert error < naive_error
    assert predictions.count() == 14 * len(
        {key for key, day in leads if day < models.FORECAST_START}
    )

    predictions_from_past = forecast.daily_lead_forecast(
        events.where("event_ts < '2025-03-18'"), date(2025, 3, 18)
    )
    assert collect_sorted_tuples(
        predictions_from_past.drop("actual_leads")
    ) == collect_sorted_tuples(predictions.drop("actual_leads"))


def test_lift_separates_causal_effect_from_selection_bias(spark):
    """Baseline conversion is 60% for affluent and 10% for mass. CAUSE adds 20 percentage points."""
    customers = []
    impressions = []
    account_openings = []
    for i in range(400):
        customer_id, index_in_group, group = str(i), i % 10, i // 10
        is_affluent = group % 2
        is_treated = group // 2 % 2
        is_targeted = group % 2 and group // 4 % 2
        customers.append(
            customer(customer_id, segment="affluent" if is_affluent else "mass")
        )
        campaigns = ["CAUSE"] * is_treated + ["CHASE"] * is_targeted
        impressions += [
            touch("2025-01-02", customer_id, "impression", campaign)
            for campaign in campaigns
        ]
        if index_in_group < (6 if is_affluent else 1) + 2 * is_treated:
            account_openings.append(
                product("2025-02-01", customer_id, "account opened")
            )

    tables = zip(
        (RAW_CUSTOMERS, RAW_MARKETING, RAW_PRODUCTS),
        (customers, impressions, account_openings),
    )
    report = lift.campaign_incremental_lift(
        *(create_dataframe(spark, *table) for table in tables)
    )
    assert_rows(
        report.select("campaign_id", "matched", "accounts", "incremental_accounts"),
        [("CAUSE", 200, 110, 40), ("CHASE", 100, 70, 0)],
    )


def test_budget_model_recovers_synthetic_curves_and_favours_best_source(spark):
    rng = np.random.default_rng(0)
    max_responses = {"google": 60, "meta": 240, "email": 0}
    adstock = dict.fromkeys(max_responses, 0.0)
    clicks = []
    account_openings = []
    for day_offset in range(200):
        day = at("2025-01-01") + timedelta(days=day_offset)
        for source in max_responses:
            cost = int(rng.choice([0, 200]))
            adstock[source] = 0.5 * adstock[source] + 0.5 * cost
            clicks.append(touch(day, "A", "click", cost=cost, source=source))
        accounts = 10 + sum(
            max_responses[name] * x / (x + 100) for name, x in adstock.items()
        )
        account_openings += [
            product(day, f"{day_offset}/{n}", "account opened")
            for n in range(round(accounts))
        ]

    events = create_dataframe(spark, RAW_MARKETING, clicks), create_dataframe(
        spark, RAW_PRODUCTS, account_openings
    )
    allocation = (
        budget.budget_response_model(*events).toArrow().to_pandas().set_index("source")
    )
    assert (allocation.carry_over == 0.5).all() and (
        allocation.holdout_rmse < allocation.baseline_rmse / 10
    ).all()
    assert list(allocation.current_accounts) == pytest.approx([30, 120, 0], abs=8)
    assert allocation.proposed_spend.sum() == pytest.approx(
        allocation.current_spend.sum()
    )
    spend_ratios = allocation.proposed_spend / allocation.current_spend
    assert (spend_ratios["meta"], spend_ratios["email"]) == pytest.approx((1.5, 0.5))
    assert (
        allocation.proposed_low["meta"] > allocation.current_spend["meta"]
        and not allocation.at_grid_edge.any()
    )

    # Changing outcomes in the holdout weeks must raise the error but not affect curve selection.
    pre_holdout_openings = events[1].where(
        F.col("event_ts") < at("2025-01-01") + timedelta(days=172)
    )
    for row in records(budget.budget_response_model(events[0], pre_holdout_openings)):
        original = allocation.loc[row["source"]]
        assert (row["carry_over"], row["half_point_spend"]) == (
            0.5,
            original.half_point_spend,
        )
        assert row["holdout_rmse"] > 100 * original.holdout_rmse


def test_budget_proposal_preserves_total_spend_without_reducing_accounts(case):
    allocation = models.budget_response_model(*case).toArrow().to_pandas()
    assert allocation.proposed_spend.sum() == pytest.approx(
        allocation.current_spend.sum()
    )
    assert (
        allocation.proposed_accounts.sum() >= allocation.current_accounts.sum() - 1e-9
    )
