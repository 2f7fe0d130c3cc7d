"""Incremental secret scanning across all versions of all files.

Each file version (a *blob*) is identified by the SHA-256 of its content, and each rule by a hash
of its definition. A ledger records which rule versions have been applied to each blob, along with
their findings. A scan processes only the (blob, rule) pairs missing from the ledger, then joins
all findings back to every path that references the blob. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtrail.functions.skew import lookup_join
from leadtrail.llm.columns import let, extract_matches, text_or_empty
from leadtrail.session import Scratch, materialize_to_parquet
from leadtrail.sources.files import Folder, escape_glob

_LEDGER_SCHEMA = """
    blob_id string, rule_versions array<string>,
    findings array<struct<rule_version:string, start:long, end:long>>
"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression for one ``kind`` of secret. It must not match the empty string.

    A match whose ``group`` is shorter than ``min_length`` is discarded but still consumes input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An id derived from the rule's definition, so editing the rule triggers a full rescan."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}@{digest[:12]}"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials that are recognised by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule("bearer", r"Bearer [\w.~+/=-]{20,}"),
    SecretRule("service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[\w-]{20,}"),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)


class SecretScanLedger:
    """An append-only record of scanned blobs and their findings, stored as Parquet in ``folder``.

    Only offsets are stored, never the secrets. Each entry records the rules applied together with
    their findings, so an interrupted or repeated scan leaves the ledger consistent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the applied ``rule_versions`` and ``findings``."""
        paths = (
            [escape_glob(self._folder)]
            if Folder(self._spark, self._folder).exists()
            else []
        )
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[SecretRule] = RULES,
        keep_cols: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Update the ledger and return ``keep_cols`` and ``secrets`` for each input row.

        ``versions`` has a ``text`` column plus identifying columns, such as path and commit.
        ``secrets`` is an array of ``(kind, start, end)``, sorted by start and then rule order.
        Offsets are in code points and ``end`` is exclusive. Null and empty texts have no secrets.
        Every input row is returned, including those with duplicate or null identifiers.
        """
        blob_id = F.sha2(text_or_empty(), 256).alias("blob_id")
        paths = materialize_to_parquet(
            versions.select(blob_id, F.struct(*keep_cols).alias("path"))
        )
        with Scratch() as scratch:
            pending = scratch.store(self._unseen(paths, rules))
            if not pending.isEmpty():
                # When few blobs are new, Spark applies the semi-join before shuffling the texts.
                blobs = (
                    versions.select(blob_id, text_or_empty().alias("text"))
                    .dropDuplicates(["blob_id"])
                    .join(pending, "blob_id", "left_semi")
                    .join(pending, "blob_id")
                )
                _apply_rules(blobs, rules).write.mode("append").parquet(self._folder)
        joined = lookup_join(paths, self._secrets(rules), "left", on=["blob_id"])
        output_cols = [
            F.col("path")[name].alias(name) for name in keep_cols if name != "secrets"
        ]
        return joined.select(
            *output_cols, F.coalesce("secrets", F.array()).alias("secrets")
        )

    def _unseen(self, paths: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that still need scanning, with their pending ``rule_versions``."""
        combined = paths.select("blob_id", F.lit(True).alias("present")).unionByName(
            self.entries().select("blob_id", "rule_versions"), allowMissingColumns=True
        )
        missing_versions = [
            F.when(
                F.count_if(F.array_contains("rule_versions", rule.version)) == 0,
                rule.version,
            )
            for rule in rules
        ]
        return (
            combined.groupBy("blob_id")
            .agg(
                F.bool_or("present").alias("present"),
                F.array_compact(F.array(*missing_versions)).alias("rule_versions"),
            )
            .filter(F.col("present") & (F.size("rule_versions") > 0))
            .drop("present")
        )

    def _secrets(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the ``secrets`` of each blob that has findings under the current rules."""
        order = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        )
        kinds = F.lit([rule.kind for rule in rules])

        def to_span(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["order"].cast("int")).alias("kind")
            return F.struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        findings = F.collect_set(F.struct("start", order.alias("order"), "end"))
        return (
            self.entries()
            .select("blob_id", F.inline("findings"))
            .filter(order > 0)
            .groupBy("blob_id")
            .agg(F.transform(F.sort_array(findings), to_span).alias("secrets"))
        )


def _apply_rules(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build one ledger entry per blob. The window and aggregation reuse the input partitioning."""
    matches = blobs.select(
        "blob_id", "rule_versions", F.inline_outer(F.concat(*map(_matches, rules)))
    )
    window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(window)
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return with_offsets.groupBy("blob_id", "rule_versions").agg(
        F.collect_list(F.when(F.col("valid"), finding)).alias("findings")
    )


def _matches(rule: SecretRule) -> Column:
    """Return the rule's matches, or an empty array if the rule is not pending for the blob.

    Spark does not return match offsets, so each match carries its ``length`` and the length of
    the ``gap`` since the previous match, from which the offsets can be derived.
    """
    text = F.col("text")

    def to_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["group"]) >= rule.min_length).alias("valid"),
        )

    def build_matches(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(full_matches))
        parts = F.arrays_zip(
            gaps, full_matches, extract_matches(text, rule.pattern, rule.group)
        )
        named_parts = parts.cast(
            "array<struct<gap:string, whole:string, group:string>>"
        )
        return F.when(
            F.size(full_matches) > 0, F.transform(named_parts, to_match_struct)
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    return F.coalesce(
        F.when(is_pending, let(extract_matches(text, rule.pattern), build_matches)),
        F.array(),
    )
