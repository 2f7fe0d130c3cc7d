"""Detect license notices in documents using only built-in Spark functions.

Exact phrases are matched word by word. Reworded, rewrapped or truncated notices are detected with
a containment join between text blocks and templates. The join uses word bigrams as tokens, so
common words that merely occur near each other do not cause false positives.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.functions.frames import alias_columns
from leadtrail.llm.columns import (
    ALNUM_WORD_PATTERN,
    ascii_lower,
    let,
    extract_matches,
    text_or_empty,
)
from leadtrail.llm.containment import containment_join
from leadtrail.session import materialize_to_parquet

CONTAINMENT_THRESHOLD = 0.8


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a license notice.

    Templates in the same ``family`` are similar, so only the best of nearby matches yields a label.
    """

    label: str
    family: str
    text: str


PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The names and standard notice sentences of widely used licenses.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate("apache-2", "apache", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2", "apache", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("gpl-2", "gnu", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "gnu", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gpl-2",
        "gnu",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    LicenseTemplate(
        "gpl-3",
        "gnu",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    LicenseTemplate("lgpl", "gnu", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "gnu", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2", "mpl", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate("cc-by", "cc", "CC BY 4.0"),
    LicenseTemplate("cc-by", "cc", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "cc", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "cc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep_cols`` along with the licenses detected in its text.

    Words are alphanumeric runs, ASCII-lowercased and indexed from 0. Blocks are sliding windows
    whose stride is the length of the longest template. Each block is three strides long, so any
    span of two strides fits entirely within a block.

    - ``n_words`` is the word count.
    - ``phrases`` lists the position (``word``) and ``label`` of every exact phrase match.
    - ``blocks`` lists the start position (``word``), ``label`` and ``containment`` of every block
      that contains at least a ``threshold`` fraction of a template's bigrams.
    - ``labels`` lists the labels of all phrase matches, and of template matches that are not
      outscored by a match from the same family in an overlapping block.
    - ``score`` is the highest containment, 1 if a phrase matches, or 0 if nothing matches.

    Null or empty text has no words. Every input row produces an output row, including rows with
    duplicate or null IDs.
    """
    token_sets = [_extract_bigrams(template.text) for template in templates]
    if not phrases or not templates or not all(token_sets):
        raise ValueError("give at least one phrase, and templates of two words or more")
    stride = max(len(_tokenize(template.text)) for template in templates)

    def scan_words(words: Column) -> Column:
        fields = {
            "n_words": F.size(words).cast("long"),
            "phrases": F.sort_array(
                F.concat(*[_find_phrase_positions(words, *x) for x in phrases.items()])
            ),
            "pairs": _find_template_bigrams(words, set().union(*token_sets)),
        }
        return F.struct(*alias_columns(fields))

    # Materialize the row IDs to keep them stable. Unique IDs also avoid skew from duplicate rows.
    scanned_docs = materialize_to_parquet(
        docs.select(
            F.struct(*keep_cols).alias("row"),
            F.inline(
                F.array(
                    let(
                        extract_matches(
                            ascii_lower(text_or_empty()), ALNUM_WORD_PATTERN
                        ),
                        scan_words,
                    )
                )
            ),
        ).withColumn("row_number", F.monotonically_increasing_id())
    )
    matches = containment_join(
        _explode_block_bigrams(scanned_docs, stride),
        ["row_number", "word"],
        token_sets,
        threshold,
    )
    max_containment = F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))
    labels = F.array_union("phrases.label", F.coalesce("labels", F.array()))
    result_cols = {
        "n_words": F.col("n_words"),
        "phrases": F.col("phrases"),
        "blocks": F.coalesce("blocks", F.array()),
        "labels": F.sort_array(labels),
        "score": F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment),
    }
    joined = scanned_docs.join(
        _aggregate_matches_by_row(matches, templates, stride), "row_number", "left"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in keep_cols if name not in result_cols
    ]
    return joined.select(*passthrough_cols, *alias_columns(result_cols))


def _tokenize(text: str) -> list[str]:
    return re.findall(ALNUM_WORD_PATTERN, text.encode().lower().decode())


def _extract_bigrams(text: str) -> set[str]:
    return set(map(" ".join, itertools.pairwise(_tokenize(text))))


def _positions(words: Column) -> Column:
    return F.sequence(F.lit(0), F.size(words))


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    phrase_words = _tokenize(phrase)

    def matches_at(pos: Column) -> Column:
        return F.array(
            *[F.get(words, pos + offset) for offset in range(len(phrase_words))]
        ) == F.lit(phrase_words)

    candidate_positions = F.when(
        F.array_contains(words, phrase_words[-1]), _positions(words)
    ).otherwise(F.array())
    return F.transform(
        F.filter(candidate_positions, matches_at),
        lambda pos: F.struct(*alias_columns({"word": pos, "label": label})),
    )


def _find_template_bigrams(words: Column, vocabulary: set[str]) -> Column:
    """Return the position and text of each bigram that appears in any template."""
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})

    def bigram_at(pos: Column) -> Column:
        return F.concat(F.get(words, pos), F.lit(" "), F.get(words, pos + 1))

    matched_positions = F.filter(
        _positions(words),
        lambda pos: F.get(words, pos).isin(first_words)
        & bigram_at(pos).isin(sorted(vocabulary)),
    )
    return F.transform(
        matched_positions,
        lambda pos: F.struct(pos.alias("at"), bigram_at(pos).alias("token")),
    )


def _explode_block_bigrams(scanned_docs: DataFrame, stride: int) -> DataFrame:
    """Emit one row per matched bigram and block it starts in. ``word`` is the block's start index."""
    last_block_start = F.col("at") - F.col("at") % stride
    block_starts = F.sequence(
        F.greatest(last_block_start - 2 * stride, F.lit(0)),
        last_block_start,
        F.lit(stride),
    )
    bigrams = scanned_docs.select("row_number", F.inline("pairs"))
    return bigrams.select("row_number", F.explode(block_starts).alias("word"), "token")


def _aggregate_matches_by_row(
    matches: DataFrame, templates: Sequence[LicenseTemplate], stride: int
) -> DataFrame:
    label = F.lit([template.label for template in templates])[F.col("template")]
    family = F.lit([template.family for template in templates])[F.col("template")]
    family_window = Window.partitionBy("row_number", family).orderBy("word")
    max_containment = F.max("containment").over(
        family_window.rangeBetween(-2 * stride, 2 * stride)
    )
    labelled_matches = matches.withColumns({"label": label, "best": max_containment})
    return labelled_matches.groupBy("row_number").agg(
        F.sort_array(F.collect_set(F.struct("word", "label", "containment"))).alias(
            "blocks"
        ),
        F.collect_set(F.when(F.col("containment") == F.col("best"), label)).alias(
            "labels"
        ),
    )
