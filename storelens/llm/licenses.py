"""Licence notices in texts: a paragraph classifier confirmed by comparison with templates.

Word n-grams of a paragraph go through a multinomial logistic regression with one class per
licence family and one for text that is no notice.  It learns the latter from the paragraphs of all
documents; how sure it must be is set on paragraphs that weren't learned from.  The model names the families; each counts
only if the paragraph also holds words that tell it from all others.  Notices wrapped over several lines are joined first.  Everything
runs as built-in functions and Spark ML inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import stage

NONE = "none"
ORDINARY = 10        # what all ordinary paragraphs together weigh, in times of the notices
# Words of notices, whatever the licence.
NOTICE = r"(?i)licen[cs]|copyright|permission|redistribut|reproduced|rights reserved|public domain|spdx|warrant"
# Every template has one of these, so a paragraph without them can't be confirmed as a notice.
ANCHORS = ["licenc", "licens", "copyright", "permission", "redistribut", "reproduced", "rights reserved", "public domain", "spdx",
           "warrant", "apache", "mozilla", "creative commons", "gpl"]
ANCHOR_WORDS = ["bsd", "gnu", "mpl", "cc", "MIT"]    # only as whole words; cc also as cc0
LEAST_SHARE = 0.1    # least probability of each family of a notice that may have several

# Names and characteristic wording of common public licences, by family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license", "Apache-2.0"],
    "mit": ["MIT License", "MIT license terms", "MIT"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL license v3",
            "GNU General Public License v3.0", "GPL-3.0", "GPLv3", "GPLv2"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL license", "LGPL-3.0", "LGPLv3"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL license", "AGPL-3.0", "AGPLv3"],
    "mpl": ["Mozilla Public License, version 2.0", "MPL 2.0 license", "MPL-2.0"],
    "cc-by": ["CC BY 4.0", "CC BY 4.0 license", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "CC BY-SA 4.0 license", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "CC BY-NC 4.0 license", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc0": ["CC0 1.0", "CC0 1.0 Universal license", "Creative Commons Zero public domain dedication license"],
}
WORDING = {
    "apache": ["you may not use this file except in compliance with the License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files", "The above copyright notice and this permission notice shall be included in all copies"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", "Redistributions of source code must retain the above copyright notice"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "proprietary": ["All rights reserved", "may not be reproduced or redistributed without prior written permission"],
}
# Words that tell a family from the others, as patterns for the output of ``words`` joined by spaces.
MARKS = {
    "apache": r"\bapache (software )?licen[cs]e|\bapache v? ?2|not use this file except in compliance with the license",
    "mit": r"\bmit licen[cs]e|\b(under|under the|identifier|licen[cs]e) mit\b|permission is hereby granted free of charge"
           r"|copyright notice and this permission notice shall be included",
    "bsd": r"\bbsd\b|redistribution and use in source and binary forms|redistributions of source code must retain",
    "gpl": r"(?<!lesser |library |affero )\bgeneral public licen[cs]e|\bgplv?\b",
    "lgpl": r"\b(lesser|library) general public licen[cs]e|\blgplv?\b",
    "agpl": r"\baffero general public licen[cs]e|\bagplv?\b",
    "mpl": r"\bmozilla public licen[cs]e|\bmpl\b",
    "cc-by": r"\b(cc by|creative commons attribution)\b(?! (sa|nc|nd|share|non?))",
    "cc-by-sa": r"\b(cc by|creative commons attribution) (sa\b|share ?alike)",
    "cc-by-nc": r"\b(cc by|creative commons attribution) (nc\b|non ?commercial)",
    "cc0": r"\bcc ?(0|zero)\b|\bcreative commons zero\b",
    "proprietary": r"\ball rights reserved\b|\bmay not be reproduced\b|\bwithout prior written permission\b",
}
# A line break inside a statement: no full stop before it, and words on the next line.
WRAPPED = r"(?<![.!?][^\p{L}\p{N}\n]{0,9})\n(?=\d+\x02[^\n]*[\p{L}\p{N}])(?<=[\p{L}\p{N}][^\p{L}\p{N}\n\x02]{0,9}\n)"
CARRIERS = ["{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
            "This work is licensed under {}.", "This project is distributed under the terms of the {}.",
            "The code is available under the {}; see the file LICENSE.", "SPDX-License-Identifier: {}"]


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; a point inside a number stays."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|\p{N}+(?:\.\p{N}+)*)"), F.lit(1))


def anchored(text: Column) -> Column:
    """Whether a text has an anchor.  Plain searches come first: they cost far less than a pattern."""
    def has(x: Column, anchors: list[str]) -> Column:
        return reduce(Column.__or__, [x.contains(a) for a in anchors])

    whole = text.rlike(r"\b((?i:bsd|gnu|mpl|cc|cc0)|MIT)\b")
    # An array of one, so that the text is lower-cased once.
    return F.exists(F.array(F.lower(text)), lambda low: has(low, ANCHORS) | (has(low, [a.lower() for a in ANCHOR_WORDS]) & whole))


def _pairs(w: Column) -> Column:
    return F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", F.get(w, i), x))


def _grams(paragraph: Column) -> Column:
    return F.transform(F.array(words(paragraph)), lambda w: F.concat(w, _pairs(w)))[0]


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines and wrapped statements that can hold a notice: every template has an anchor word.

    ``position`` is the line's number, ``start`` that of the first line of its statement, and
    ``joined`` marks a whole statement of several lines.
    """
    numbered = F.array_join(F.transform(F.split(F.col(text), "\n", -1), lambda x, i: F.concat(i.cast("string"), F.lit("\x02"), x)), "\n")
    statements = F.split(F.regexp_replace(numbered, WRAPPED, "\x01"), "\n", -1)
    found = docs.where(anchored(F.col(text))).select(F.col(key).alias("key"), F.explode(statements).alias("statement"))
    lines = F.split("statement", "\x01", -1)
    whole = F.struct(F.substring_index("statement", "\x02", 1).alias("position"), F.regexp_replace(
        "statement", r"(^|\x01)\d+\x02", " ").alias("paragraph"), F.lit(True).alias("joined"))
    single = F.transform(lines, lambda x: F.struct(F.substring_index(x, "\x02", 1).alias("position"), F.regexp_replace(
        x, r"^\d+\x02", "").alias("paragraph"), F.lit(False).alias("joined")))
    return (found.where(anchored(F.col("statement")))
            .select("key", F.substring_index("statement", "\x02", 1).cast("int").alias("start"),
                    F.explode(F.when(F.size(lines) > 1, F.concat(single, F.array(whole))).otherwise(single)).alias("line"))
            .select("key", "start", F.col("line.position").cast("int").alias("position"), "line.paragraph", "line.joined")
            .where(anchored(F.col("paragraph"))))


def _ordinary(docs: DataFrame, text: str, known: list[str]) -> DataFrame:
    """All paragraphs without a family's words, as how often each set of ``known`` n-grams occurs.

    ``held`` splits the paragraphs in two halves.
    """
    lines = docs.select(F.explode(F.split(text, "\n", -1)).alias("paragraph")).where(F.length("paragraph") > 0)
    # No family's words come without an anchor, so few lines need the longer comparison.
    marked = F.when(anchored(F.col("paragraph")), F.concat_ws(" ", words(F.col("paragraph"))).rlike("|".join(MARKS.values())))
    return (lines.where(~F.coalesce(marked, F.lit(False)))
            .select(F.array_sort(F.array_distinct(F.filter(_grams(F.col("paragraph")), lambda g: g.isin(known)))).alias("grams"),
                    (F.pmod(F.xxhash64("paragraph"), F.lit(2)) == 0).alias("held"))
            .groupBy("grams", "held").agg(F.count(F.lit(1)).alias("n")))


def train(docs: DataFrame, text: str = "text") -> tuple[PipelineModel, list[str], float]:
    """The model, its classes, and the least probability that a notice must reach.

    Notices come from the templates, ordinary paragraphs from all documents; the features are the
    n-grams of the templates.  A model of one half of the ordinary paragraphs sets the limit, which
    one in a thousand of the other half may pass.  The model returned has learned from both.
    """
    spark = docs.sparkSession
    notices = [(c.format(n), f) for f, names in NAMES.items() for n in names for c in CARRIERS]
    notices += [(w, f) for f, ws in WORDING.items() for w in ws for _ in range(4)]
    classes = [NONE, *sorted({f for _, f in notices})]
    # Text about licences that grants none: the carriers without a name.
    none = [(c.format(x), NONE) for c in CARRIERS for x in ("", "agreement", "terms of the owner", "driving licence", "license")]
    made = spark.createDataFrame([(p, float(classes.index(f))) for p, f in notices + none], "paragraph string, label double") \
        .select(_grams(F.col("paragraph")).alias("grams"), "label", F.lit(1.0).alias("weight")).cache()
    known = sorted(r.gram for r in made.select(F.explode("grams").alias("gram")).distinct().collect())
    plain = stage(_ordinary(docs, text, known), "licenses")
    vectors = CountVectorizerModel.from_vocabulary(known, inputCol="grams", outputCol="features").setBinary(True).setMinTF(1.0)

    def fit(rows: DataFrame) -> PipelineModel:
        total = rows.agg(F.sum("n")).first()[0] or 1
        weighed = rows.select("grams", F.lit(0.0).alias("label"), (F.col("n") * (ORDINARY * len(notices) / total)).alias("weight"))
        return Pipeline(stages=[vectors, LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial", weightCol="weight")]) \
            .fit(made.unionByName(weighed))

    # Probabilities in steps of a thousandth, so that few rows reach the driver.
    sure = fit(plain.where("NOT held")).transform(plain.where("held")).groupBy(
        F.ceil((1 - F.get(vector_to_array("probability"), 0)) * 1000).alias("p")).agg(F.sum("n").alias("n")).orderBy(F.desc("p")).collect()
    may_pass, limit = sum(r.n for r in sure) / 1000, 0.0
    for r in sure:
        may_pass -= r.n
        if may_pass < 0:
            limit = r.p / 1000
            break
    model = fit(plain)
    made.unpersist()
    return model, classes, max(0.5, limit)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every document: the key, ``n_notices``, ``families`` and ``notices``.

    ``notices`` lists each notice's line number (from 0), family
    (``unknown`` if the paragraph doesn't confirm any family that the model names), the probability that
    it is a notice and the largest share found of one of the family's templates.  A line that
    names several families has an entry for each.  Null texts and texts without a notice have empty lists.
    Keys must be unique.
    """
    model, classes, limit = train(docs, text)
    found = paragraphs(docs, key, text).withColumn("words", words(F.col("paragraph"))).withColumn("pairs", _pairs(F.col("words")))
    found = model.transform(found.withColumn("grams", F.concat("words", "pairs"))).withColumn("p", vector_to_array("probability"))
    said = F.concat_ws(" ", "words")
    named = F.array_compact(F.array(*[F.when((F.get("p", F.lit(classes.index(f))) >= LEAST_SHARE) & said.rlike(mark), F.lit(f))
                                      for f, mark in MARKS.items()]))
    templates = docs.sparkSession.createDataFrame(
        [(f, t) for table in (NAMES, WORDING) for f, ts in table.items() for t in ts], "family string, template string")
    # One row per family, as many as the tables above name.
    templates = (templates.withColumn("template", _pairs(words(F.col("template")))).where(F.size("template") > 0).groupBy("family")
                 .agg(F.collect_list("template").alias("templates")))
    judged = (found.withColumn("probability", 1 - F.get("p", F.lit(0)))
              .withColumn("named", F.when(F.col("probability") >= limit, named).otherwise(F.array().cast("array<string>")))
              .where((F.size("named") > 0) | ((F.col("prediction") != classes.index(NONE)) & ~F.col("joined")
                                                   & F.col("paragraph").rlike(NOTICE)))
              .withColumn("family", F.explode(F.when(F.size("named") > 0, F.col("named")).otherwise(F.array(F.lit("unknown")))))
              .join(F.broadcast(templates), "family", "left")
              .withColumn("likeness", F.coalesce(F.array_max(F.transform("templates", lambda t: F.size(
                  F.array_intersect(t, F.col("pairs"))) / F.size(F.array_distinct(t)))), F.lit(0.0)))
              # Of a wrapped statement, lines that name a family count first, then the whole, then unclear lines.
              .withColumn("rank", F.when(F.col("family") == "unknown", 0).when(F.col("joined"), 1).otherwise(2)))
    notice = F.struct("position", "family", "probability", "likeness")
    best = (judged.groupBy("key", "start", "rank").agg(F.collect_list(notice).alias("found"))
            .groupBy("key", "start").agg(F.max_by("found", "rank").alias("found")))
    notices = best.groupBy("key").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("notices"))
    empty = F.expr("CAST(array() AS array<struct<position:int,family:string,probability:double,likeness:double>>)")
    return (docs.select(F.col(key).alias("key")).join(notices, "key", "left")
            .withColumn("notices", F.coalesce("notices", empty))
            .select(F.col("key").alias(key), F.size("notices").cast("long").alias("n_notices"),
                    F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices"))
