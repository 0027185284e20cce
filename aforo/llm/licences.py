"""Identify the licences that documents name or quote.

Paragraphs are read in overlapping windows of words, so that it doesn't matter
where lines end. A logistic regression over the word pairs of licence talk says
which licence a window grants, if any. It is trained on the usual notices of each
licence family, alone and inside ordinary prose, and on all prose of the corpus
as the unknown class. A prediction counts if it is surer than nearly all
wrong ones on held-out prose. The classifier names the family, or several if one
window grants more. A family is confirmed if the window holds most of one of its
notices, with wording that no other family has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

UNKNOWN = "unknown"
# Wording that licensors ask users to put into their works.
NOTICES = (
    ("AGPL", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Licensed under the BSD 3-Clause License"),
    ("BSD", "Released under the BSD 2-Clause License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0", "Released under CC0 1.0 Universal"),
    ("CC0", "has dedicated the work to the public domain by waiving all rights to the work worldwide"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL", "Licensed under the Mozilla Public License, version 2.0"),
)
# Short names and titles that stand for a grant, by family.
IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",), "Apache": ("Apache-2.0",), "BSD": ("BSD-2-Clause", "BSD-3-Clause"), "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",), "CC-BY-SA": ("CC-BY-SA-4.0",), "CC0": ("CC0-1.0",), "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"), "MIT": ("MIT",), "MPL": ("MPL-2.0",),
}
TITLES = (
    ("AGPL", "GNU Affero General Public License Version 3"),
    ("Apache", "Apache License Version 2.0, January 2004"),
    ("GPL", "GNU General Public License Version 2"),
    ("GPL", "GNU General Public License Version 3"),
    ("LGPL", "GNU Lesser General Public License Version 3"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL", "Mozilla Public License Version 2.0"),
)
NOTICES += TITLES + tuple(
    (family, form.format(name))
    for family, names in IDENTIFIERS.items()
    for name in names
    for form in ("SPDX-License-Identifier: {}", "Licensed under the {} license")
)
# Talk of licences that grants none.
OTHER_TALK = (
    "A driving licence is required for this post",
    "The licence fee is due on the first of the month",
    "The terms of the license are not public",
    "He lost his license to practise medicine",
    "This product is sold under license from the manufacturer",
    "All rights reserved",
    "The restaurant is licensed to sell alcohol",
    "You may not use this work without permission",
)
FAMILIES = tuple(sorted({family for family, _ in NOTICES}))
# Notices that are taken back.
DENIALS = tuple(
    f"This work is not {notice[0].lower()}{notice[1:]}" for _, notice in NOTICES if notice.startswith(("Licensed", "Released"))
)
# Prose that mentions licences is no sure example of the unknown class.
MENTION = r"(?i)licen[cs]|creative commons|\bcc0?[ -]|public domain|redistribut|free software"
SEPARATOR = r"[^\p{L}\p{N}]+"
# What the prose counts for in training, in passages, however much there is; and the prose around each notice.
PROSE = 3_200
SETTINGS = 8
# Kinds of passages that a task of the regression learns from.
KINDS_A_TASK = 50_000
# The share of held-out prose that may be taken for a licence before the notices are compared.
FALSE_ALARMS = 0.001
# The least chance of a family, among all families, for a window to name it.
NAMED = 0.02
# The share of a notice's word pairs that a window must hold.
CONFIRMED = 0.6
PARAGRAPH_END = r"(?>\r\n|\r|\n)[^\S\r\n]*(?>\r\n|\r|\n)"
# Words of a window, and from one to the next. Any notice, of 25 words at most, is whole in one of them.
WINDOW, STEP = 48, 24


class LicenceModel(NamedTuple):
    """A fitted classifier and the probability that a grant of a licence needs."""

    classifier: PipelineModel
    threshold: float


def _pairs(text: str) -> Iterator[tuple[str, str]]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return zip(words, words[1:])


def word_pairs(notice: str) -> list[str]:
    """The word pairs of a notice, as the classifier sees them."""
    return sorted({f"{a} {b}" for a, b in _pairs(notice)})


# Other word pairs say nothing about licences, so the model's size doesn't depend on the corpus.
VOCABULARY = tuple(sorted({pair for text in (*(notice for _, notice in NOTICES), *OTHER_TALK, *DENIALS) for pair in word_pairs(text)}))


def own_pairs(family: str, notice: str) -> list[str]:
    """The word pairs of a notice that no notice of another family has."""
    others = {pair for other, text in NOTICES if other != family for pair in word_pairs(text)}
    return [pair for pair in word_pairs(notice) if pair not in others]


def _telling_windows(docs: DataFrame) -> DataFrame:
    """(row, doc_id, paragraph, passage): the windows with a word pair of one family alone, and the first of each text."""
    own = F.array(*map(F.lit, sorted({pair for family, notice in NOTICES for pair in own_pairs(family, notice)})))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - STEP - 1, F.lit(0)), F.lit(STEP))
    pairs = F.zip_with("window", F.slice("window", 2, WINDOW), lambda a, b: F.concat_ws(" ", a, b))
    return (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .select("row", "doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), PARAGRAPH_END)).alias("paragraph", "text"))
        .select("row", "doc_id", "paragraph", F.split(F.lower("text"), SEPARATOR).alias("words"))
        .select("row", "doc_id", "paragraph", F.posexplode(F.transform(starts, lambda at: F.slice("words", at + 1, WINDOW))).alias("at", "window"))
        .where((F.col("paragraph") + F.col("at") == 0) | F.arrays_overlap(pairs, own))
        .select("row", "doc_id", "paragraph", F.array_join("window", " ").alias("passage"))
    )


def count_passages(docs: DataFrame) -> DataFrame:
    """(place, pairs, n): how many lines of prose without licences hold the same word pairs of licence talk.

    All lines of ``docs`` (text) count. They are dealt by checksum into five places for each notice.
    """
    lines = docs.where("text is not null").select(F.explode(F.split("text", r"[\r\n]+")).alias("passage"))
    prose = lines.where((F.trim("passage") != "") & ~F.col("passage").rlike(MENTION))
    place = (F.crc32(F.col("passage").cast("binary")) % (5 * len(NOTICES))).cast("int").alias("place")
    words = prose.select(place, F.split(F.lower("passage"), SEPARATOR).alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    known = F.array_intersect(F.array(*map(F.lit, VOCABULARY)), pairs)
    return words.select("place", known.alias("pairs")).groupBy("place", "pairs").agg(F.count("*").alias("n"))


def train_licence_model(docs: DataFrame) -> LicenceModel:
    """Learn to tell licence notices from each other and from the prose of ``docs`` (text).

    All prose is used. Passages with the same word pairs of licence talk are one
    example, weighted by their number. A fifth of the passages is held out to set the
    threshold. Without documents, the model knows the notices alone.
    """
    spark = docs.sparkSession
    prose = cut_lineage(count_passages(docs))
    held_out = F.col("place") % 5 == 0
    passages, kinds = prose.where(~held_out).agg(F.coalesce(F.sum("n"), F.lit(1)), F.count("*")).first()
    notices = F.array(
        *(F.struct(F.lit(FAMILIES.index(f) + 1.0).alias("label"), F.array(*map(F.lit, word_pairs(n))).alias("pairs")) for f, n in NOTICES)
    )
    other = F.array(*(F.struct(F.lit(0.0).alias("label"), F.array(*map(F.lit, word_pairs(t))).alias("pairs")) for t in OTHER_TALK + DENIALS))
    given = spark.range(1).select(F.explode(F.concat(notices, other)).alias("of")).select("of.*", F.lit(1.0).alias("weight"))
    learned = prose.where(~held_out).select("pairs", "n", F.get(notices, F.floor(F.col("place") / 5).cast("int")).alias("of"))
    alone = learned.select(F.lit(0.0).alias("label"), "pairs", (F.col("n") * min(1.0, PROSE / passages)).alias("weight"))
    within = learned.select(
        "of.label", F.array_union("pairs", "of.pairs").alias("pairs"), (F.col("n") * min(1.0, len(NOTICES) * SETTINGS / passages)).alias("weight")
    )
    vectors = CountVectorizerModel.from_vocabulary(list(VOCABULARY), inputCol="pairs", outputCol="features").setBinary(True)
    # Each step of the regression runs a task per partition, so there are few.
    examples = cut_lineage(given.unionByName(alone).unionByName(within).coalesce(kinds // KINDS_A_TASK + 2))
    examples = vectors.transform(examples).select("label", "features", "weight")
    regression = LogisticRegression(family="multinomial", regParam=0.0003, maxIter=60, weightCol="weight").fit(examples)
    words = RegexTokenizer(inputCol="passage", outputCol="words", pattern=SEPARATOR)
    classifier = PipelineModel([words, NGram(inputCol="words", outputCol="pairs"), vectors, regression])
    unknown = vector_to_array("probability")[0]
    judged = regression.transform(vectors.transform(prose.where(held_out))).select((1 - unknown).alias("licence"), "n")
    surest = judged.agg(F.percentile("licence", F.lit(1 - FALSE_ALARMS), F.col("n"))).first()[0]
    return LicenceModel(classifier, max(0.5, surest or 0.0))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The licence families that each document names.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row per
    row: doc_id, licences (families by name; empty if there is none), n_notices
    (families named, counted anew in each paragraph) and score (the surest
    prediction among them, else 0). Null and empty texts name no licence.
    """
    chances = vector_to_array("probability")
    judged = model.classifier.transform(_telling_windows(docs)).select(
        "row", "doc_id", "paragraph", "pairs", chances.alias("chances"), (1 - chances[0]).alias("granted")
    )
    templates = F.array(
        *(
            F.struct(
                F.lit(FAMILIES.index(family)).alias("family"),
                F.array(*map(F.lit, word_pairs(notice))).alias("pairs"),
                F.array(*map(F.lit, own_pairs(family, notice))).alias("own"),
            )
            for family, notice in NOTICES
        )
    )
    held = F.filter(
        templates,
        lambda t: (F.element_at("chances", t["family"] + 2) >= F.col("granted") * NAMED)
        & (F.size(F.array_intersect(t["pairs"], F.col("pairs"))) >= F.size(t["pairs"]) * CONFIRMED)
        & F.arrays_overlap(t["own"], F.col("pairs")),
    )
    confirmed = F.when(F.col("granted") >= model.threshold, F.array_distinct(F.transform(held, lambda t: t["family"])))
    named = judged.select("row", "doc_id", "paragraph", "granted", F.explode_outer(confirmed).alias("family"))
    families = F.array(*(F.when(F.max(F.col("family") == at), F.lit(name)) for at, name in enumerate(FAMILIES)))
    return (
        named.groupBy("row", "doc_id")
        .agg(
            F.array_compact(families).alias("licences"),
            F.count_distinct("paragraph", "family").alias("n_notices"),
            F.coalesce(F.max(F.when(F.col("family").isNotNull(), F.col("granted"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document of ``folder``."""
    docs = read_table(spark, folder, "documents")
    return find_licences(docs, train_licence_model(docs))
