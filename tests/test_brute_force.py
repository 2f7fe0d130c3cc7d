"""Compare queries that have no SQL equivalent with brute-force Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest

from leadtrail.domain import CUSTOMER_ATTRIBUTES
from leadtrail.operators import journeys, targeting
from leadtrail.plans import adoption, attribution, models, load_equivalent_sql
from leadtrail.sources.catalog import RAW_CUSTOMERS, RAW_MARKETING, RAW_PRODUCTS
from tests.builders import create_dataframe, product, touch
from tests.comparison import assert_rows, records, sql_records, collect_sorted_tuples

START, WON, LOST = range(3)


def compute_conversion_probability(paths, removed_state=None):
    """Return the conversion probability of the Markov chain built from ``paths``.

    Entering ``removed_state`` counts as a non-conversion.
    """
    transitions = Counter(transition for path in paths for transition in pairwise(path))
    index = {state: i for i, state in enumerate({WON}.union(*transitions))}
    matrix = np.zeros((len(index), len(index)))
    for (state, target), count in transitions.items():
        matrix[index[state], index[target]] = 0 if state == removed_state else count
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    identity = np.eye(len(index))
    return np.linalg.solve(identity - matrix, identity[index[WON]])[index[START]]


def test_markov_removal_effects(case):
    spark, data_dir = case
    touches = defaultdict(list)
    for row in sql_records(data_dir, load_equivalent_sql("journey_touches")):
        touches[row["customer_id"], row["converted"]].append(
            (row["event_ts"], row["campaign_id"])
        )
    paths = [
        [
            START,
            *(campaign for _, campaign in sorted(journey)),
            WON if converted else LOST,
        ]
        for (_, converted), journey in touches.items()
    ]
    path_counts = Counter(campaign for path in paths for campaign in set(path[1:-1]))
    effects = {
        name: 1
        - compute_conversion_probability(paths, name)
        / compute_conversion_probability(paths)
        for name in path_counts
    }
    conversions = sum(path[-1] == WON for path in paths)
    assert_rows(
        attribution.markov_attribution(spark, data_dir),
        [
            (name, path_counts[name], x, conversions * x / sum(effects.values()))
            for name, x in effects.items()
        ],
    )


@pytest.fixture(scope="module")
def looping_touches(spark):
    sequences = {"A": "XYX", "B": "YZ", "C": "X", "D": "ZX", "E": "W"}
    rows = [
        touch(f"2025-01-0{day}", cust_id, "click", campaign)
        for cust_id, sequence in sequences.items()
        for day, campaign in enumerate(sequence, start=1)
    ]
    return create_dataframe(spark, RAW_MARKETING, rows)


def test_markov_removal_effects_with_hundreds_of_campaigns(spark):
    rng = random.Random(0)
    sequences = [[f"K{rng.randrange(200)}" for _ in range(4)] for _ in range(500)]
    touches = [
        touch(f"2025-01-0{day}", str(cust_id), "click", campaign)
        for cust_id, sequence in enumerate(sequences)
        for day, campaign in enumerate(sequence, start=1)
    ]
    openings = [
        product("2025-02-01", str(cust_id), "account opened") for cust_id in range(200)
    ]
    effects_df = journeys.markov_attribution(
        create_dataframe(spark, RAW_MARKETING, touches),
        create_dataframe(spark, RAW_PRODUCTS, openings),
    )
    actual = dict(
        collect_sorted_tuples(effects_df.select("campaign_id", "removal_effect"))
    )
    paths = [
        [START, *sequence, WON if cust_id < 200 else LOST]
        for cust_id, sequence in enumerate(sequences)
    ]
    assert actual.keys() == set().union(*sequences)
    for name in list(actual)[::10]:
        assert actual[name] == pytest.approx(
            1 - compute_conversion_probability(paths, name) / 0.4, abs=1e-9
        )


def test_markov_effects_are_zero_without_conversions(spark, looping_touches):
    effects_df = journeys.markov_attribution(looping_touches, RAW_PRODUCTS.empty(spark))
    assert_rows(
        effects_df, [("W", 1, 0, 0), ("X", 3, 0, 0), ("Y", 2, 0, 0), ("Z", 2, 0, 0)]
    )


def test_model_comparison_matches_each_attribution_model_by_campaign(spark, awkward):
    markov = records(attribution.markov_attribution(spark, awkward))
    last_touch = sql_records(awkward, load_equivalent_sql("last_touch_attribution"))
    multi_touch = sql_records(awkward, load_equivalent_sql("multi_touch_attribution"))

    def iter_credits(campaign):
        for column in ("first_campaign_id", "last_campaign_id"):
            yield sum(row[column] == campaign for row in last_touch)
        for column in ("linear_credit", "position_credit", "decay_credit"):
            yield sum(
                row[column] for row in multi_touch if row["campaign_id"] == campaign
            )

    assert_rows(
        attribution.attribution_model_comparison(spark, awkward),
        [
            (
                x["campaign_id"],
                *iter_credits(x["campaign_id"]),
                x["attributed_accounts"],
            )
            for x in markov
        ],
    )


def test_mix_adjusted_rates_match_per_lead_raking(case):
    spark, data_dir = case
    leads = [
        row
        for row in sql_records(data_dir, load_equivalent_sql("listed_journeys"))
        if row["lead_date"]
    ]
    target_marginals = {
        attr: Counter(lead[attr] for lead in leads) for attr in CUSTOMER_ATTRIBUTES
    }
    expected = []
    for channel in {lead["channel"] for lead in leads}:
        channel_leads = [lead for lead in leads if lead["channel"] == channel]
        weights = np.ones(len(channel_leads))
        for attr in ("segment", "age_band", "residency") * 20:
            for value in {lead[attr] for lead in channel_leads}:
                mask = [lead[attr] == value for lead in channel_leads]
                weights[mask] *= target_marginals[attr][value] / weights[mask].sum()
        converted = np.array(
            [lead["account_opened"] is not None for lead in channel_leads]
        )
        rates = converted.mean(), np.average(converted, weights=weights)
        effective_sample_size = weights.sum() ** 2 / (weights @ weights)
        expected.append(
            (f"ch_{channel}", len(channel_leads), *rates, effective_sample_size)
        )
    assert_rows(adoption.mix_adjusted_channel_rates(spark, data_dir), expected)


def test_incremental_lift_matches_per_customer_reference(skewed_spark, awkward):
    customers = {
        row["customer_id"]: row
        for row in sql_records(awkward, load_equivalent_sql("listed_journeys"))
    }
    (last_day,) = sql_records(awkward, load_equivalent_sql("last_day"))[0].values()
    first_exposures = defaultdict(dict)
    for row in sql_records(
        awkward, f"{load_equivalent_sql('dated_marketing')} ORDER BY event_ts DESC"
    ):
        if row["event_type"] == "impression" and row["customer_id"] in customers:
            first_exposures[row["campaign_id"]][row["customer_id"]] = row["event_date"]

    def get_stratum(cust_id):
        week = customers[cust_id]["created_date"].toordinal() // 7
        return week, itemgetter(*CUSTOMER_ATTRIBUTES)(customers[cust_id])

    def has_account(cust_id, day):
        return (
            customers[cust_id]["account_opened"] is not None
            and customers[cust_id]["account_opened"] <= day
        )

    def is_eligible(cust_id, day):
        return customers[cust_id]["created_date"] <= day and not has_account(
            cust_id, day
        )

    expected = []
    for campaign, exposure_dates in first_exposures.items():
        treated = [
            (cust_id, day)
            for cust_id, day in exposure_dates.items()
            if is_eligible(cust_id, day)
        ]
        pairs = []
        for cust_id, day in treated:
            end = day + timedelta(days=30)
            peers = [
                x
                for x in customers
                if get_stratum(x) == get_stratum(cust_id) and is_eligible(x, day)
            ]
            controls = [
                has_account(x, end) for x in peers if exposure_dates.get(x, end) > day
            ]
            if controls and end <= last_day:
                pairs.append((has_account(cust_id, end), np.mean(controls)))
        accounts = sum(converted for converted, _ in pairs)
        baseline = sum(rate for _, rate in pairs)
        std_error = math.sqrt(sum((converted - rate) ** 2 for converted, rate in pairs))
        lift_metrics = (
            accounts - baseline,
            std_error,
            accounts / baseline - 1 if baseline else None,
        )
        if treated:
            expected.append(
                (campaign, len(treated), len(pairs), accounts, baseline, *lift_metrics)
            )
    assert sum(row[2] for row in expected) > 10
    assert_rows(models.campaign_incremental_lift(skewed_spark, awkward), expected)


def test_control_group_is_balanced_ten_percent_stratified_sample(case):
    spark, data_dir = case
    customers = sql_records(data_dir, load_equivalent_sql("distinct_customers"))
    assignments = {
        row["customer_id"]: row
        for row in records(adoption.control_group_sample(spark, data_dir))
    }
    strata = defaultdict(list)
    for customer in customers:
        strata[tuple(customer[attr] for attr in CUSTOMER_ATTRIBUTES)].append(
            assignments[customer["customer_id"]]
        )
    assert len(assignments) == len(customers)
    for stratum, members in strata.items():
        assert {tuple(member.values())[1:5] for member in members} == {
            (*stratum, len(members))
        }
        assert sum(member["in_control"] for member in members) == math.ceil(
            len(members) / 10
        )

    for sort_keys in (["customer_id"], ["created_date", "customer_id"]):
        ranked = sorted(customers, key=itemgetter(*sort_keys))
        in_control = [
            assignments[customer["customer_id"]]["in_control"] for customer in ranked
        ]
        imbalance = abs(sum(in_control[: len(in_control) // 2]) - sum(in_control) / 2)
        assert imbalance <= 2.5 * math.sqrt(sum(in_control))


def test_control_group_depends_only_on_ids_and_seed(spark, sample):
    customers_df = RAW_CUSTOMERS.read(spark, sample)
    assignments = collect_sorted_tuples(targeting.control_group_sample(customers_df))
    assert_rows(
        targeting.control_group_sample(customers_df.union(customers_df).repartition(7)),
        assignments,
    )
    assert (
        collect_sorted_tuples(targeting.control_group_sample(customers_df, seed=7))
        != assignments
    )
