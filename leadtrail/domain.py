"""Domain definitions: category values, funnel stages and conversion rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The documented values of each category column. RAW accepts others; the rule tests report them.
AGE_BANDS = ("18-25", "26-35", "36-45", "46-60", "60+")
RESIDENCIES = ("AD", "ES", "FR")
SEGMENTS = ("mass", "affluent")
SOURCES = ("google", "meta", "email", "seo", "branch_referral")
PAID_SOURCES = ("google", "meta", "email")
CHANNELS = ("web", "app", "branch")
DEVICES = ("mobile", "desktop")
TOUCH_TYPES = ("impression", "click", "lead")
PRODUCT_FAMILIES = ("account", "card", "loan", "mortgage")
CREDIT_FAMILIES = ("loan", "mortgage")
PRODUCT_EVENT_TYPES = ("opened", "applied", "approved", "activated")

# Attributes used to compare, match and stratify customers.
CUSTOMER_ATTRIBUTES = ("segment", "age_band", "residency")


def is_event_type(*event_types: str) -> Column:
    """True for marketing or product events of one of the given types."""
    return F.col("event_type").isin(*event_types)


@dataclass(frozen=True)
class Stage:
    """A funnel stage, reached at a customer's earliest event of a given product family and type."""

    family: str
    event_type: str

    @property
    def name(self) -> str:
        """The stage's name, such as ``loan_applied``."""
        return f"{self.family}_{self.event_type}"

    @property
    def ts(self) -> str:
        """The name of the timestamp column recording when the stage was reached."""
        return f"{self.name}_ts"

    @property
    def date_id(self) -> str:
        """The name of the date key column recording when the stage was reached."""
        return f"{self.name}_date_id"

    @property
    def count(self) -> str:
        """The name of the stage's customer count column, such as ``loans_applied``."""
        return f"{self.family}s_{self.event_type}"

    def matches(self) -> Column:
        """True for product events with this stage's product family and event type."""
        return (F.col("product_family") == self.family) & is_event_type(self.event_type)


ACCOUNT_OPENED = Stage("account", "opened")
CARD_OPENED = Stage("card", "opened")
LOAN_APPLIED = Stage("loan", "applied")
LOAN_APPROVED = Stage("loan", "approved")
MORTGAGE_APPLIED = Stage("mortgage", "applied")
MORTGAGE_APPROVED = Stage("mortgage", "approved")

STAGES = (
    ACCOUNT_OPENED,
    CARD_OPENED,
    LOAN_APPLIED,
    LOAN_APPROVED,
    MORTGAGE_APPLIED,
    MORTGAGE_APPROVED,
)

# The stages at which a customer acquires a product.
ACQUISITIONS = (ACCOUNT_OPENED, CARD_OPENED, LOAN_APPROVED, MORTGAGE_APPROVED)

# Maps each funnel count to the customer funnel date column that it counts.
FUNNEL_COUNTS = {
    "leads": "lead_date_id",
    **{stage.count: stage.date_id for stage in STAGES},
}

# Maps each lead cohort key to its source column in the customer funnel.
COHORT_KEYS = {
    "date_id": "lead_date_id",
    "campaign_id": "first_campaign_id",
    "channel_id": "first_channel_id",
}


@dataclass(frozen=True)
class Rate:
    """A conversion rate, computed as a ratio of summed counts rather than an average of ratios."""

    metric: str
    numerator: str
    denominator: str

    @property
    def column(self) -> str:
        """The rate's column name in reports."""
        return f"{self.metric}_rate"


# Walk-in customers open accounts without a lead. The default lead rate excludes them so that
# it cannot exceed 100%; the gross rate includes them.
LEAD_TO_ACCOUNT = Rate("lead_to_account", "attributed_accounts", "leads")
LEAD_TO_ACCOUNT_GROSS = Rate("lead_to_account_gross", "accounts_opened", "leads")
ACCOUNT_TO_CARD = Rate("account_to_card", "cards_opened", "accounts_opened")
LOAN_APPROVAL = Rate("loan_approval", "loans_approved", "loans_applied")
MORTGAGE_APPROVAL = Rate("mortgage_approval", "mortgages_approved", "mortgages_applied")

RATES = (LEAD_TO_ACCOUNT, ACCOUNT_TO_CARD, LOAN_APPROVAL, MORTGAGE_APPROVAL)
