"""An exact join of token sets to the templates that they mostly contain, in built-in functions.

The filters are those of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). None of them can lose a pair that meets the threshold.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.session import materialize_to_parquet

# The templates and the order of their tokens are broadcast, so their size is checked.
MAX_TEMPLATE_TOKENS = 200_000


def containment_join(
    members: DataFrame,
    keys: Sequence[str],
    templates: Sequence[Collection[str]],
    threshold: float,
) -> DataFrame:
    """Every set that holds at least ``threshold`` of the distinct tokens of a template.

    ``members`` has a row per ``token`` of the set named by ``keys``; repeats do not matter. The
    result has the keys, the ``template``'s number from 0, and the share held as ``containment``.
    Tokens of no template cannot add to an overlap, so they are left out of the sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"join at most {MAX_TEMPLATE_TOKENS} template tokens at a time"
        )
    catalogue = _build_template_index(members, templates, threshold)
    order = F.broadcast(
        materialize_to_parquet(_rank_tokens_by_frequency(members, catalogue))
    )
    ranks = F.sort_array(F.collect_set("rank"))

    wanted = (
        catalogue.join(order, "token")
        .groupBy("template", "needed")
        .agg(ranks.alias("wanted"))
    )
    index = wanted.select(
        "*", _prefix_tokens("wanted", F.col("needed")).alias("wanted_at", "rank")
    )
    least_needed = min(
        (_min_overlap(tokens, threshold) for tokens in templates if tokens), default=1
    )
    held = members.join(order, "token").groupBy(*keys).agg(ranks.alias("held"))
    probes = held.select(
        "*", _prefix_tokens("held", F.lit(least_needed)).alias("held_at", "rank")
    )

    needed = F.col("needed")
    long_enough = F.size("held") >= needed
    in_prefix = F.col("held_at") <= F.size("held") - needed
    still_possible = F.count("*") + F.least(
        F.size("held") - F.max("held_at") - 1, F.size("wanted") - F.max("wanted_at") - 1
    )
    candidates = (
        probes.join(F.broadcast(index), "rank")
        .filter(long_enough & in_prefix)
        .groupBy(*keys, "held", "template", "needed", "wanted")
        .agg(still_possible.alias("at_most"))
        .filter(F.col("at_most") >= needed)
    )
    overlap = F.size(F.array_intersect("wanted", "held"))
    return candidates.filter(overlap >= needed).select(
        *keys, "template", (overlap / F.size("wanted")).alias("containment")
    )


def _min_overlap(tokens: Collection[str], threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * len(set(tokens)))


def _build_template_index(
    members: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """A row per ``template`` and ``token``, with the token's ``number`` and the overlap needed."""
    numbers = {
        token: number for number, token in enumerate(sorted(set().union(*templates)))
    }
    rows = [
        {
            "template": template,
            "needed": needed,
            "token": token,
            "number": numbers[token],
        }
        for template, tokens in enumerate(templates)
        for needed in [_min_overlap(tokens, threshold)]
        for token in set(tokens)
    ]
    layout = "array<struct<template:int, needed:int, token:string, number:int>>"
    one_row = members.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.inline(F.from_json(F.lit(json.dumps(rows)), layout)))


def _rank_tokens_by_frequency(members: DataFrame, catalogue: DataFrame) -> DataFrame:
    """A distinct ``rank`` for each template token, rising with its frequency in all the sets."""
    vocabulary = catalogue.select("token", "number").distinct()
    sightings = members.select("token").join(F.broadcast(vocabulary), "token")
    rank = F.count("*") * MAX_TEMPLATE_TOKENS + F.col("number")
    counted = (
        sightings.unionByName(vocabulary)
        .groupBy("token", "number")
        .agg(rank.alias("rank"))
    )
    return counted.drop("number")


def _prefix_tokens(ranks: str, needed: Column) -> Column:
    """The positions and ranks that come too early for ``needed`` common tokens to all lie later."""
    length = F.greatest(F.size(ranks) - needed + 1, F.lit(0))
    return F.posexplode(F.slice(ranks, 1, length))
