"""Primary and foreign key checks for the star schema, since Parquet cannot enforce constraints.

Duplicate keys fan out joins and inflate metrics, and orphaned foreign keys drop rows from
dashboards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.domain import FUNNEL_COUNTS
from leadtrail.functions.frames import constant_rows, union_by_name, explode_records
from leadtrail.functions.measures import total

_DAILY_GRAIN = {
    "date_id": "dim_date",
    "campaign_id": "dim_campaign",
    "channel_id": "dim_channel",
}

# The columns that should uniquely identify a row in each table.
PRIMARY_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_campaign": ["campaign_id"],
    "dim_channel": ["channel_id"],
    "dim_product": ["product_id"],
    "dim_date": ["date_id"],
    "fact_marketing_daily": list(_DAILY_GRAIN),
    "fact_funnel_customer": ["customer_id"],
    "funnel_kpis_daily": list(_DAILY_GRAIN),
}

# The dimension referenced by each foreign key column, per fact table.
FOREIGN_KEYS = {
    "fact_marketing_daily": _DAILY_GRAIN,
    "funnel_kpis_daily": _DAILY_GRAIN,
    "fact_funnel_customer": {
        "customer_id": "dim_customer",
        **dict.fromkeys(FUNNEL_COUNTS.values(), "dim_date"),
        "first_campaign_id": "dim_campaign",
        "first_channel_id": "dim_channel",
    },
}


def check_key_constraints(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``failing_rows`` per key constraint, given the mart tables keyed by name.

    The ``unique`` rule counts duplicates beyond the first row of each key. Every other rule is
    named after a foreign key column and counts rows whose non-null value is not in its dimension.
    """
    duplicate_counts = [
        _count_duplicate_keys(name, mart[name], key)
        for name, key in PRIMARY_KEYS.items()
    ]
    return union_by_name([*duplicate_counts, _count_orphan_rows(mart)])


def _count_duplicate_keys(
    table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit("unique").alias("rule"),
            total(F.col("count") - 1).alias("failing_rows"),
        )
    )


def _count_orphan_rows(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows, pre-aggregating by value so one skew-free join checks all foreign keys."""

    def unpivot_foreign_keys(name: str, columns: Mapping[str, str]) -> DataFrame:
        fk_values = explode_records(
            {"rule": column, "dimension": dimension, "member": F.col(column)}
            for column, dimension in columns.items()
        )
        all_rules = constant_rows(mart[name].sparkSession, "rule", columns)
        return union_by_name([mart[name].select(fk_values), all_rules]).withColumn(
            "table_name", F.lit(name)
        )

    def get_dimension_keys(name: str) -> DataFrame:
        dimension_keys = mart[name].select(
            F.lit(name), *PRIMARY_KEYS[name], F.lit(True)
        )
        return dimension_keys.toDF("dimension", "member", "known")

    dimensions = sorted(
        {name for columns in FOREIGN_KEYS.values() for name in columns.values()}
    )
    is_orphan = F.isnotnull("member") & F.isnull("known")
    return (
        union_by_name(
            unpivot_foreign_keys(name, columns)
            for name, columns in FOREIGN_KEYS.items()
        )
        .groupBy("table_name", "rule", "dimension", "member")
        .count()
        .join(
            union_by_name(map(get_dimension_keys, dimensions)).distinct(),
            ["dimension", "member"],
            "left",
        )
        .groupBy("table_name", "rule")
        .agg(total(F.when(is_orphan, F.col("count"))).alias("failing_rows"))
    )
