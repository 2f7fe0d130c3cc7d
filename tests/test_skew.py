"""Skew-handling utilities must distribute hot keys across tasks without changing results."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.graph import connected_components
from leadtrail.functions.ranking import add_random_rank, summarize_histogram
from leadtrail.functions.skew import HotKeys, repeat_rows
from leadtrail.functions.timeline import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    with_timeline_columns,
)
from leadtrail.operators.engagement import marketing_sessions
from leadtrail.sources.catalog import CUSTOMER_CHANGES, RAW_TABLES, read
from tests.comparison import assert_rows, collect_sorted_tuples

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def fixed_spark(spark):
    """Return a session with AQE and auto-broadcast disabled, so it shuffles as on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="module")
def events(fixed_spark):
    """Return one event per minute. Every third has the same hot key, and most values are null."""
    row_id = F.col("id")
    customer_id = F.when(row_id % 3 == 0, "hot").otherwise(
        (row_id % 2000).cast("string")
    )
    return fixed_spark.range(0, ROW_COUNT, numPartitions=40).select(
        customer_id.alias("customer_id"),
        F.when(row_id > 0, F.timestamp_seconds(row_id * 60 - 86_400)).alias("event_ts"),
        F.when(row_id % 451 == 0, row_id).alias("value"),
    )


def largest_task_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def largest_shuffle_partition(df):
    """Return the row count of the largest partition across all shuffles in the plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            spark = df.sparkSession
            shuffled_rdd = node.execute()
            shuffled_jdf = spark._jsparkSession.internalCreateDataFrame(
                shuffled_rdd, node.schema(), False
            )
            sizes = (
                DataFrame(shuffled_jdf, spark).groupBy(F.spark_partition_id()).count()
            )
            max_rows = max(max_rows, sizes.agg(F.max("count")).first()[0] or 0)
    return max_rows


def test_only_frequent_keys_are_hot(events):
    assert list(HotKeys.of(events).pieces) == ["hot"]
    assert not HotKeys.of(events.filter("customer_id != 'hot'"))


def test_edge_case_tables_have_both_hot_and_regular_keys(skewed_spark, awkward):
    for df in read(skewed_spark, awkward, *RAW_TABLES, CUSTOMER_CHANGES):
        hot_keys = HotKeys.of(df)
        assert "C0" in hot_keys.pieces and not df.filter(~hot_keys.matches()).isEmpty()


def test_hot_keys_are_detected_in_small_tables(spark):
    assert HotKeys.of(spark.range(100).select(F.lit("hot").alias("customer_id")))


def test_salted_join_distributes_hot_key_from_single_partition(events):
    partitioned_df = events.repartitionByRange(8, "customer_id").checkpoint()
    lookup_df = partitioned_df.select("customer_id").distinct()
    salted_df = HotKeys.of(partitioned_df).join(partitioned_df, lookup_df).checkpoint()
    assert_rows(salted_df, collect_sorted_tuples(partitioned_df))
    assert (
        largest_task_share(salted_df) < 0.1 < 0.33 < largest_task_share(partitioned_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_exact_duplicates(events, how):
    duplicates_df = events.select("customer_id")
    lookup_df = (
        duplicates_df.filter("customer_id != '7'")
        .distinct()
        .withColumn("found", F.lit(True))
    )
    unsalted_df = duplicates_df.join(lookup_df, "customer_id", how).checkpoint()
    salted_df = (
        HotKeys.of(duplicates_df).join(duplicates_df, lookup_df, how).checkpoint()
    )
    assert_rows(salted_df, collect_sorted_tuples(unsalted_df))
    assert largest_task_share(salted_df) < 0.1 < 0.33 < largest_task_share(unsalted_df)


def test_sliced_timeline_matches_sequential_reference(events):
    value = F.col("value")
    column_specs = {
        "before": PreviousValue(value),
        "after": NextValue(value),
        "sum": PrecedingSum(value),
    }
    actual = with_timeline_columns(
        events, HotKeys.of(events), ["event_ts"], column_specs
    ).checkpoint()

    timelines, expected = {}, []
    for row in collect_sorted_tuples(events):
        timelines.setdefault(row[0], []).append(row)
    for rows in timelines.values():
        non_null_values = [
            (i, row[2]) for i, row in enumerate(rows) if row[2] is not None
        ]
        for i, row in enumerate(rows):
            preceding = [None, *(x for j, x in non_null_values if j < i)]
            following = [*(x for j, x in non_null_values if j > i), None]
            expected.append((*row, preceding[-1], following[0], sum(preceding[1:])))
    assert_rows(actual, expected)
    assert largest_task_share(actual) < 0.1


def test_hot_key_sessionization_is_distributed_for_range_partitioned_input(events):
    campaign = F.pmod(F.unix_seconds("event_ts"), F.lit(7)).cast("string")
    touch_columns = {
        "campaign_id": campaign,
        "event_type": F.lit("click"),
        "cost": F.lit(1),
    }
    touches = events.dropna(subset="event_ts").withColumns(touch_columns)
    sessions = marketing_sessions(
        touches.repartitionByRange(8, "customer_id").checkpoint()
    )
    assert_rows(
        sessions.filter("customer_id = 'hot'").select("events", "campaigns"),
        [(19_999, 7)],
    )
    assert largest_shuffle_partition(sessions) < 0.1 * ROW_COUNT


def test_percentile_computation_is_distributed_for_single_large_group(fixed_spark):
    histogram = fixed_spark.range(-ROW_COUNT, 3 * ROW_COUNT).selectExpr(
        "id", "0 AS g", "2 AS n"
    )
    percentiles = summarize_histogram(
        histogram, ["g"], "id", "n", {"a": 25, "b": 99, "c": 100}
    )
    assert_rows(percentiles, [(0, -1, 177_599, 179_999)])
    assert largest_shuffle_partition(percentiles) < 0.1 * 4 * ROW_COUNT


def test_repeat_rows_distributes_large_counts_across_tasks(fixed_spark):
    counts = fixed_spark.sql(
        "VALUES ('none', 0L), ('one', 1L), ('many', 2000001L) t(name, copies)"
    )
    repeated_df = repeat_rows(counts, "copies")
    assert_rows(repeated_df.groupBy("name").count(), [("one", 1), ("many", 2_000_001)])
    assert largest_task_share(repeated_df) < 0.3
    numbered_by_name = repeat_rows(counts, "copies", "number").groupBy("name")
    assert_rows(
        numbered_by_name.agg(F.count_distinct("number"), F.max("number")),
        [("one", 1, 0), ("many", 2_000_001, 2_000_000)],
    )


def test_random_rank_numbers_each_group_without_gaps(fixed_spark):
    df = fixed_spark.range(9000).withColumn("big", F.col("id") > 10)
    ranked_df = add_random_rank(df, ["big"], "id", seed=1).checkpoint()
    sizes = {False: 11, True: 8989}
    expected = [
        (is_big, rank + 1, size)
        for is_big, size in sizes.items()
        for rank in range(size)
    ]
    assert_rows(ranked_df.select("big", "rank", "group_size"), expected)
    assert largest_task_share(ranked_df) < 0.1


def test_connected_components_of_chains_stars_and_cycles(skewed_spark):
    nodes = [f"n{number}" for number in random.Random(0).sample(range(10_000), 804)]
    chain = nodes[:400]
    star = nodes[400:800]
    cycle = nodes[800:803]
    singleton = nodes[803:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star * 2),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (singleton[0], singleton[0]),
    ]
    edges_df = skewed_spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["a", "b"])
    )
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(
        connected_components(edges_df, "a", "b")
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, cycle, singleton])
    )
