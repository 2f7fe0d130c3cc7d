"""Customer targeting: follow-up lead selection and control group sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import CUSTOMER_ATTRIBUTES, is_event_type
from leadtrail.functions.dates import last_event_date, utc_date
from leadtrail.functions.ranking import add_random_rank
from leadtrail.operators.customers import distinct_customers, filter_known_customers
from leadtrail.operators.funnel import conversions, lead_struct


def follow_up_leads(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    max_per_campaign: int = 50,
    after_days: int = 14,
) -> DataFrame:
    """Return each campaign's most engaged leads older than ``after_days`` with no account.

    Leads are ranked by click count, descending, then by most recent first lead.
    """
    leads = (
        marketing.filter(is_event_type("click", "lead"))
        .groupBy("customer_id")
        .agg(
            F.min(F.when(is_event_type("lead"), lead_struct())).alias("lead"),
            F.count_if(is_event_type("click")).alias("clicks"),
        )
        .select("customer_id", "lead.*", "clicks")
    )
    lead_age_days = F.datediff(
        last_event_date(marketing, products), utc_date("first_lead_ts")
    )
    candidates = filter_known_customers(
        leads.filter(lead_age_days > after_days), customers
    ).join(conversions(products), "customer_id", "left_anti")
    # Spark applies the limit in every task before the shuffle, so large campaigns stay cheap.
    rank_window = Window.partitionBy("campaign_id").orderBy(
        F.desc("clicks"), F.desc("first_lead_ts"), "customer_id"
    )
    return (
        candidates.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= max_per_campaign)
        .withColumn("position", F.col("position").cast("long"))
        .select("campaign_id", "position", "customer_id", "first_lead_ts", "clicks")
    )


def control_group_sample(
    customers: DataFrame,
    percent: int = 10,
    strata: Sequence[str] = CUSTOMER_ATTRIBUTES,
    seed: int = 42,
) -> DataFrame:
    """Assign exactly ``percent`` percent of each stratum, rounded up, to the control group.

    Sampling depends only on the seed and customer IDs, not on row order, duplicates or
    partitioning.
    """
    ranked = add_random_rank(distinct_customers(customers), strata, "customer_id", seed)
    return ranked.select(
        "customer_id",
        *strata,
        F.col("group_size").alias("stratum_size"),
        ((F.col("rank") - 1) * 100 < F.col("group_size") * percent).alias("in_control"),
    )
