"""Restore CSV files from a line archive so that past deliveries can be reloaded.

An archive holds many small files, so they are compacted into a few large, splittable *bundles*.
Each bundle line is an original line prefixed with three source metadata fields: the file name,
the line number, and whether the file had a valid header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.skew import lookup_join
from leadtrail.sources.deliveries import Delivery, is_header
from leadtrail.sources.tables import Table

LINES_PER_BUNDLE = 5_000_000


def restore_bundles(
    spark: SparkSession,
    delivery: Delivery,
    archive_root: str,
    output_dir: str,
    lines_per_bundle: int = LINES_PER_BUNDLE,
) -> None:
    """Write a feed's archived lines to a new directory. Bundling does not affect load results."""
    lines_df = delivery.archive.read(spark, archive_root)
    first_lines_by_file = lines_df.filter(F.col("line_no") == 1).groupBy("file_name")
    header_flags_df = first_lines_by_file.agg(
        F.bool_or(is_header("line_text", delivery.table)).alias("headed")
    )
    metadata_cols = (
        F.url_encode("file_name"),
        "line_no",
        F.coalesce("headed", F.lit(False)),
    )
    (
        lookup_join(lines_df, header_flags_df, "left", on=["file_name"])
        .select(F.concat_ws(",", *metadata_cols, "line_text"))
        .write.option("maxRecordsPerFile", lines_per_bundle)
        .text(output_dir)
    )


def read_bundles(
    spark: SparkSession, paths: str | Sequence[str], table: Table
) -> DataFrame:
    """Read a feed's bundles like ``read_lines``, preserving each line's source metadata."""
    # The explode makes Spark split each line once instead of once per field and filter.
    split_expr = F.explode(F.array(F.split("value", ",", 4)))
    fields = F.col("fields")
    lines_df = spark.read.text(paths, lineSep="\n").select(split_expr.alias("fields"))
    return lines_df.select(
        F.url_decode(fields[0]).alias("file_name"),
        fields[1].cast("long").alias("line_no"),
        fields[3].alias("line_text"),
        fields[2].cast("boolean").alias("headed"),
    )
