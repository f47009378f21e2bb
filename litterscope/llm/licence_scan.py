"""Find licence notices: a trained paragraph classifier names the family, a template comparison confirms it."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents, stored

#: Names by which notices refer to a licence, by family.
FAMILIES = {
    "apache": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"),
    "mit": ("the MIT License", "an MIT style license", "the MIT license terms"),
    "gpl": ("the GNU General Public License, version 3", "the GNU General Public License, version 2 or later", "the GNU GPL v3"),
    "lgpl": ("the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v2.1"),
    "bsd": ("the BSD 3-Clause License", "the 2-clause BSD license", "a BSD style license"),
    "mpl": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "cc": ("CC BY 4.0", "CC BY-NC 4.0", "CC BY-SA 4.0", "a Creative Commons Attribution license", "CC0 1.0"),
    "reserved": ("",),
}
OPENINGS = (
    "Licensed under {}.", "This work is licensed under {}.", "Released under {}.", "Distributed under {}.",
    "This file is made available under the terms of {}.", "You may use this software under {}.",
)
RESERVED = ("All rights reserved.", "Copyright by the author. All rights reserved.", "No part may be reproduced without permission. All rights reserved.")
#: Sentences with legal words that grant no licence.
OTHER = (
    "You need a driving license to rent a car.", "The fishing license costs ten euros a year.", "She asked for permission to leave.",
    "The software was released in March.", "Copyright law is taught in the second term.", "The public library is open to all.",
    "His license was revoked under the new law.", "Terms of delivery are listed below.", "A general meeting was held in public.",
    "The rights of children must be protected.", "Seats are reserved for members.", "This work is under review.",
)
#: Sentences of the standard licence texts and file headers.
TEXTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, without warranties or conditions of any kind, either express or implied.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "cc": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",),
}
#: Wording of notices; anything but letters may stand between two words, as in wrapped comments.
CUE = "(?i)" + "|".join(
    cue.replace(" ", r"[\W\d]+")
    for cue in (
        "licen[sc]", "copyright", "rights reserved", "creative commons", r"\bcc0\b", r"\bcc by\b", "hereby granted", r"\bredistributions? (and use|of source|in binary)",
        "free software", "source code form", "copy of the mpl", r"provided [\w ]*\bas is\b", "without warrant", "endorse or promote products",
    )
)
#: Each of these wordings holds one of these or matches the pattern below; looking for them takes far less time.
CUE_PARTS = ("licen", "copyright", "reserved", "commons", "granted", "redistribution", "software", "source", "mpl", "provided", "warrant", "endorse")
CUE_CC = r"(?i)cc(0|[\W\d]+by)"
#: Where a notice may end: at blank lines, or at a line's end that also ends a sentence.
PASSAGE_END = r"(?=\n)(?:^\n+|(?<=[.!?:][^\p{L}\p{N}\n]{0,3})\n+|\n{2,}|\n$)"
#: A family is named only if so much of one of its templates' words occurs.
LEAST_OVERLAP = 0.6


def templates() -> list[tuple[str, str]]:
    named = [(f, o.format(n)) for f, names in FAMILIES.items() if f != "reserved" for o, n in product(OPENINGS, names)]
    return named + [("reserved", text) for text in RESERVED] + [(f, text) for f, texts in TEXTS.items() for text in texts]


def words(text: str) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families, and the probability from which a family is named.

    Sparse logistic regression over word 1- and 2-grams of the templates and of
    other legal-sounding sentences.  The least probability is the one that
    judges most held-out sentences rightly, by a model that has not seen them.
    """
    rows = templates() + [("unknown", text) for text in OTHER] * 3
    labels = sorted({family for family, _ in rows})
    unseen = {text for group in (OTHER, [t for f, t in templates() if f != "reserved" and t not in sum(TEXTS.values(), ())]) for text in group[::4]}
    data = spark.createDataFrame([(float(labels.index(f)), t, t in unseen) for f, t in rows], "label double, paragraph string, unseen boolean").coalesce(1)
    steps = [
        RegexTokenizer(inputCol="paragraph", outputCol="_words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _grams FROM __THIS__"),
        HashingTF(inputCol="_grams", outputCol="features", numFeatures=1 << 12, binary=True),
        LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=60, family="multinomial"),
    ]
    trial = Pipeline(stages=steps).fit(data.where("NOT unseen")).transform(data.where("unseen").distinct())
    judged = trial.select("label", "prediction", F.array_max(vector_to_array("probability")).alias("sure")).collect()
    unknown = float(labels.index("unknown"))
    known = sorted({0.0, 1.0} | {r.sure for r in judged})
    cuts = [(low + high) / 2 for low, high in zip(known, known[1:])]
    right = [sum((r.prediction if r.sure >= cut else unknown) == r.label for r in judged) for cut in cuts]
    best = [cut for cut, n in zip(cuts, right) if n == max(right)]
    return Pipeline(stages=steps).fit(data), labels, best[len(best) // 2]


def passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line and, as ``whole``, every passage of several lines; ``passage_no`` is a passage's first line.

    ``cue`` tells whether it has the wording of notices.
    """
    mark = lambda line, at: F.when(line.rlike(r"[\p{L}\p{N}]"), F.concat(at.cast("string"), F.lit("\x01"), line)).otherwise("")
    lines = F.transform(F.split(F.replace(text, F.lit("\x01"), F.lit(" ")), "\n"), mark)  # each with its number, blank ones empty
    parts = F.filter(F.split(F.array_join(lines, "\n"), PASSAGE_END), lambda part: part.contains("\x01"))
    number = lambda part: F.substring_index(part, "\x01", 1).cast("int")
    # In one select with explode, Spark would search the whole text again for each of its parts.
    lower = docs.select(key, text, F.lower(text).alias("_lower"))
    may = reduce(Column.__or__, [F.col("_lower").contains(part) for part in CUE_PARTS]) | F.col(text).rlike(CUE_CC)
    worded = lower.select(key, text, (may & F.col(text).rlike(CUE)).alias("_worded"))
    found = worded.select(key, "_worded", F.explode(parts).alias("part"))
    single = F.transform(F.filter(F.split("part", "\n"), lambda line: line != ""), lambda line: F.struct(line.alias("marked"), F.lit(False).alias("whole")))
    several = F.when(F.col("part").contains("\n"), F.array(F.struct(F.col("part").alias("marked"), F.lit(True).alias("whole"))))
    entries = found.select(key, "_worded", number(F.col("part")).alias("passage_no"), F.inline(F.when(several.isNull(), single).otherwise(F.concat(single, several))))
    return entries.select(
        key,
        "passage_no",
        number(F.col("marked")).alias("paragraph_no"),
        "whole",
        F.when(F.col("whole"), F.regexp_replace("marked", r"(?m)^\d+\x01", "")).otherwise(F.substring_index("marked", "\x01", -1)).alias("paragraph"),
        (F.col("_worded") & F.col("marked").rlike(CUE)).alias("cue"),
    )


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with ``licences``: an entry per line or passage that looks like a notice.

    Every line and passage is classified.  Those that name no family are
    reported only if they have the wording of notices.  A notice wrapped over
    several lines is judged as a whole, at its first line, unless one of its
    lines names a family by itself.  ``family`` is ``unknown`` where the
    probability is too low or no template of the family confirms it.  Null and
    empty texts have no entries.  Repeated keys are merged.
    """
    spark = docs.sparkSession
    model, labels, least = train(spark)
    scores = vector_to_array("probability")
    scored = model.transform(passages(docs, key, text)).select(
        key, "passage_no", "paragraph_no", "whole", "paragraph", "cue",
        # The filter must not move below the model, which would then run once for each column it asks for.
        # Spark leaves it above an expression that depends on the row's number.
        F.when(F.monotonically_increasing_id() >= 0, F.array_max(scores)).alias("probability"),
        F.element_at(F.array(*map(F.lit, labels)), F.col("prediction").cast("int") + 1).alias("guess"),
    )
    found = stored(scored.where((F.col("guess") != "unknown") & (F.col("probability") >= least) | F.col("cue")), "licence-paragraphs")
    known = spark.createDataFrame(templates(), "guess string, template string").select("guess", words("template").alias("_template"))
    compared = (
        found.select("paragraph", "guess", "probability").distinct().withColumn("_own", words("paragraph"))
        .join(F.broadcast(known), "guess", "left")
        .groupBy("paragraph", "guess", "probability")
        .agg(F.coalesce(F.max(F.size(F.array_intersect("_own", "_template")) / F.size("_template")), F.lit(0.0)).alias("overlap"))
    )
    sure = (F.col("probability") >= least) & (F.col("overlap") >= LEAST_OVERLAP)
    named = compared.withColumn("family", F.when(sure, F.col("guess")).otherwise("unknown"))
    judged = found.drop("guess", "probability").join(named, "paragraph").groupBy(key, "passage_no").agg(
        F.max("whole").alias("several"),
        F.max(~F.col("whole") & (F.col("family") != "unknown")).alias("by_line"),
        F.collect_list(F.struct("paragraph_no", "family", "probability", "overlap", "whole", "cue")).alias("entries"),
    )
    reported = lambda x: x["cue"] | (x["family"] != "unknown")
    kept = F.filter("entries", lambda x: (x["whole"] == (F.col("several") & ~F.col("by_line"))) & reported(x))
    entries = judged.select(key, F.inline(kept)).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("paragraph_no", "family", "probability", "overlap"))).alias("licences")
    )
    return docs.select(key).distinct().join(entries, key, "left").select(
        key, F.coalesce("licences", F.expr("CAST(array() AS array<struct<paragraph_no:int,family:string,probability:double,overlap:double>>)")).alias("licences")
    )


def document_licences(spark: SparkSession, data_root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(documents(spark, data_root))
