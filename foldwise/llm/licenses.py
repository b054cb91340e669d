"""Licence notices in documents, by the Dice coefficient of word bigrams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by SPDX identifier, as projects usually print them.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "either version 2 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0."],
}
LEAST_DICE = 0.8


def normal_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words, as hashes."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.xxhash64(a, b)))


def spans(text: Column) -> Column:
    """What notices may fill, with a number for the kind: lines (0), sentences within a line (1) and two neighbouring lines (2)."""
    numbered = lambda kind, texts: F.transform(texts, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("span")))

    def of_lines(lines: Column) -> Column:
        several = F.filter(F.transform(lines, lambda line: F.split(line, r"(?<=[.]) +")), lambda parts: F.size(parts) > 1)
        both = F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(numbered(0, lines), numbered(1, F.flatten(several)), numbered(2, F.filter(both, lambda b: b.isNotNull())))

    return F.flatten(F.transform(F.array(F.split(text, "\n")), of_lines))


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Licences whose notice a document repeats, with a Dice coefficient of `least` or more.

    A notice may be a line, a sentence within one, or run over two lines.
    Returns doc_id, license, dice (of the best place) and lines (how many lines
    match; if none does alone, how many sentences, or else pairs of lines), one
    row for each document and licence.  A place is compared with a template
    only if their numbers of bigrams allow that coefficient.  When several
    licences fit a place, the best one counts; ties go to the first name.  Null, empty and one-word texts match nothing.  Repeated rows count
    as one document; so do rows without a doc_id.
    """
    spark = docs.sparkSession
    templates = [(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    table = spark.createDataFrame(templates, "license string, text string").select("license", bigrams(normal_words(F.col("text"))).alias("pairs"))
    known = [(r["license"], r["pairs"]) for r in table.collect() if r["pairs"]]
    narrow, wide = least / (2 - least), (2 - least) / least
    places = docs.select("doc_id", F.inline(spans(F.col("text"))))
    paired = places.select("doc_id", "kind", F.transform(F.array(normal_words(F.col("span"))), bigrams)[0].alias("pairs"))
    any_pair = F.array(*map(F.lit, sorted({p for _, pairs in known for p in pairs})))
    paired = paired.where(F.arrays_overlap("pairs", any_pair))

    def dice(pairs: list[int]) -> Column:
        shared = F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs))))
        size = F.size("pairs")
        return F.when(size.between(len(pairs) * narrow, len(pairs) * wide), 2 * shared / (size + len(pairs))).otherwise(0.0)

    scores = F.array(*[F.struct((-dice(pairs)).alias("rank"), F.lit(name).alias("license")) for name, pairs in known])
    best = paired.select("doc_id", "kind", F.array_min(scores).alias("best")).select("doc_id", "kind", "best.license", (-F.col("best.rank")).alias("dice"))
    counts = [F.nullif(F.count_if(F.col("kind") == kind), F.lit(0)) for kind in range(3)]
    return best.where(F.col("dice") >= least).groupBy("doc_id", "license").agg(F.max("dice").alias("dice"), F.coalesce(*counts).alias("lines"))


def license_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
