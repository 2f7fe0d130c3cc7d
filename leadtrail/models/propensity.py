"""Propensity models for lead conversion, credit approval and product take-up.

Each ``build_*_examples`` function returns one labelled row per example. Features are
point-in-time correct: they use only what was known at the time, so later events cannot leak in.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail import domain
from leadtrail.domain import (
    ACCOUNT_OPENED,
    CARD_OPENED,
    CUSTOMER_ATTRIBUTES,
    is_event_type,
)
from leadtrail.functions.dates import (
    MICROS_PER_HOUR,
    day_start,
    days_between,
    micros_between,
)
from leadtrail.functions.frames import alias_columns, explode_records
from leadtrail.functions.skew import lookup_join
from leadtrail.models.classifier import Classifier
from leadtrail.operators.customers import distinct_customers
from leadtrail.operators.funnel import get_first_leads, get_stage_times
from leadtrail.session import checkpoint_dataframe

# An example is labelled positive if the outcome occurs within this many days.
OUTCOME_WINDOW_DAYS = 30

# The event that marks take-up for each product that can be offered.
OFFERS = (CARD_OPENED, domain.LOAN_APPLIED, domain.MORTGAGE_APPLIED)

LEAD_CONVERSION_CLASSIFIER = Classifier(
    "converted",
    (*CUSTOMER_ATTRIBUTES, "channel", "source", "device", "clicked", "had_product"),
)
APPROVAL_CLASSIFIER = Classifier(
    "approved",
    (
        "product_family",
        "segment",
        "size",
        "size_unknown",
        "had_account",
        "had_card",
        "had_credit",
    ),
)
TAKE_UP_CLASSIFIER = Classifier(
    "taken_up",
    (
        "product_family",
        *(f"family_{name}" for name in ("segment", "age_band", "channel", "holdings")),
        *(f"{offer.family}_tenure" for offer in OFFERS),
    ),
)

# Reference amounts, used only to centre the log-scaled ``size`` feature near 0.
_TYPICAL_AMOUNTS = {"loan": 10_000, "mortgage": 150_000}


def build_lead_examples(
    customers: DataFrame, marketing: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each known customer's first lead and whether it ``converted`` within the outcome window."""
    leads = get_first_leads(marketing, "source", "device")
    examples = leads.join(distinct_customers(customers), "customer_id")
    clicks_as_of_lead = F.count_if(F.col("event_ts") <= F.col("first_lead_ts"))
    examples = _with_event_aggregates(
        examples,
        marketing.filter(is_event_type("click")),
        clicked=_rounded_log(clicks_as_of_lead + 1),
    )
    return _with_event_aggregates(
        examples,
        products,
        had_product=F.count_if(F.col("event_ts") < F.col("first_lead_ts")) > 0,
        converted=F.count_if(
            ACCOUNT_OPENED.matches() & _is_in_outcome_window("first_lead_ts")
        )
        > 0,
    )


def build_approval_examples(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return each known customer's first application per credit family, with an ``approved`` label."""
    applications = (
        products.filter(
            is_event_type("applied") & F.col("product_family").isin(*_TYPICAL_AMOUNTS)
        )
        .groupBy("customer_id", F.col("product_family").alias("family"))
        .agg(
            F.min("event_ts").alias("applied_ts"),
            F.max_by("amount", F.struct(-F.unix_micros("event_ts"), "amount")).alias(
                "asked"
            ),
        )
    )
    is_prior_event = F.col("event_ts") < F.col("applied_ts")
    is_same_family_approval = is_event_type("approved") & (
        F.col("product_family") == F.col("family")
    )
    examples = _with_event_aggregates(
        applications.join(distinct_customers(customers), "customer_id"),
        products,
        had_account=F.count_if(is_prior_event & ACCOUNT_OPENED.matches()) > 0,
        had_card=F.count_if(is_prior_event & CARD_OPENED.matches()) > 0,
        had_credit=F.count_if(is_prior_event & is_event_type("approved")) > 0,
        approved=F.count_if(
            is_same_family_approval & _is_in_outcome_window("applied_ts")
        )
        > 0,
    )
    typical_amount = F.coalesce(
        *[F.when(F.col("family") == f, x) for f, x in _TYPICAL_AMOUNTS.items()]
    )
    log_ratio = _rounded_log(F.col("asked").cast("double") / typical_amount)
    # Treat missing, non-positive and extreme outlier amounts as unknown, since they are uninformative.
    return examples.withColumns(
        {
            "product_family": F.col("family"),
            "size": F.when(F.abs(log_ratio) <= 3, log_ratio),
        }
    ).withColumn("size_unknown", F.isnull("size"))


def build_take_up_examples(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return one row per account holder and product not yet taken up at the start of each as-of date."""
    account_holders = (
        get_stage_times(products, [ACCOUNT_OPENED, *OFFERS])
        .join(distinct_customers(customers), "customer_id")
        .join(get_first_leads(marketing), "customer_id", "left")
    )
    as_of = F.col("as_of")
    taken_ts = F.col("taken_ts")
    family = F.col("product_family")
    offers = explode_records(
        {"product_family": s.family, "taken_ts": F.col(s.ts)} for s in OFFERS
    )
    features = {
        "segment": F.col("segment"),
        "age_band": F.col("age_band"),
        "channel": F.when(F.col("first_lead_ts") < as_of, F.col("channel")),
        "holdings": F.concat_ws(
            "+", *[F.when(F.col(s.ts) < as_of, s.family) for s in OFFERS]
        ),
    }
    tenure_months = F.round(days_between(ACCOUNT_OPENED.ts, as_of) / 30, 1)
    return (
        account_holders.withColumn(
            "as_of", F.explode(F.array(*map(day_start, as_of_dates)))
        )
        .select("*", offers)
        .filter(
            (F.col(ACCOUNT_OPENED.ts) < as_of)
            & (taken_ts.isNull() | (taken_ts >= as_of))
        )
        .select(
            "customer_id",
            "as_of",
            "product_family",
            F.coalesce(
                days_between(as_of, taken_ts) < OUTCOME_WINDOW_DAYS, F.lit(False)
            ).alias("taken_up"),
            *alias_columns(
                {
                    f"family_{name}": F.concat_ws("/", family, x)
                    for name, x in features.items()
                }
            ),
            *alias_columns(
                {
                    f"{s.family}_tenure": F.when(family == s.family, tenure_months)
                    for s in OFFERS
                }
            ),
        )
    )


def next_product_scores(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    as_of: date,
    training_periods: int = 3,
) -> DataFrame:
    """Score each account holder's propensity to take up each new product in the window from ``as_of``.

    The model is trained on earlier periods whose outcome windows all end by ``as_of``.
    ``taken_up`` is the actual outcome, to the extent that the data covers the window.
    """
    as_of_dates = [
        as_of - timedelta(days=OUTCOME_WINDOW_DAYS * lag)
        for lag in range(training_periods + 1)
    ]
    examples = checkpoint_dataframe(
        build_take_up_examples(customers, marketing, products, as_of_dates)
    )
    is_current = F.col("as_of") == day_start(as_of)
    scored = TAKE_UP_CLASSIFIER.score(
        TAKE_UP_CLASSIFIER.fit(examples.filter(~is_current)),
        examples.filter(is_current),
    )
    return scored.select("customer_id", "product_family", "taken_up", "score")


def _with_event_aggregates(
    examples: DataFrame, events: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over the customer's ``events`` to each example. Assumes few examples per customer."""
    event_columns = [
        name
        for name in events.columns
        if name == "customer_id" or name not in examples.columns
    ]
    joined = lookup_join(events.select(*event_columns), examples, "right")
    return joined.groupBy(*examples.columns).agg(*alias_columns(aggregates))


def _is_in_outcome_window(start_col: str) -> Column:
    return micros_between(start_col, "event_ts").between(
        0, OUTCOME_WINDOW_DAYS * 24 * MICROS_PER_HOUR
    )


def _rounded_log(value: Column) -> Column:
    """Return the natural logarithm, rounded to one decimal to reduce feature cardinality."""
    return F.round(F.log(value), 1)
