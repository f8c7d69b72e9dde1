"""Finding licenses in text by diagonal voting.

Every run of three words of a text is joined with the runs of the license templates.
Each match votes for a diagonal: its place in the text less its place in the template.
A copied license puts all its votes on one diagonal, and words that were added or left
out move the rest to a neighbouring one, so diagonals at most ``SHIFT`` apart are
merged.  A span counts if its votes cover enough of the template and it isn't much longer.
Phrases are short templates that must stand word by word.  ``license_texts`` holds whole
license texts and notices, without the lines that name their holders; sentences stand for
licenses that are too long to be copied along.

Everything is DataFrame operations; only the templates, which are fixed, are broadcast.
Rows with the same id and the same text give one row.  Null text has no words.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmoves.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHIFT = 4
COVERED = 0.7

PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Whole texts, by the label that is the file's name.
TEXTS = [(path.stem, path.read_text().lower()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
#: Sentences that identify a license when its name is missing.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("reserved", "no part of this publication may be reproduced distributed or transmitted in any form or by any means"),
]


def _template_runs(spark: SparkSession) -> DataFrame:
    """One row for each run of three words of each template."""
    rows = []
    for number, (label, text) in enumerate([*PHRASES, *TEMPLATES, *TEXTS]):
        words = re.findall("[a-z0-9]+", text)
        rows += [(*words[i : i + 3], number, label, number < len(PHRASES), i, len(words)) for i in range(len(words) - 2)]
    columns = "t1 string, t2 string, t3 string, template int, label string, phrase boolean, place int, size int"
    return spark.createDataFrame(rows, columns).withColumn("run", F.xxhash64("t1", "t2", "t3"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, spans``; a span is ``label, phrase, first, last, score`` in words from 0."""
    lower = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"))
    following = lambda n: F.slice("words", n + 1, F.greatest(F.size("words") - n, F.lit(0)))
    runs = words.select(
        "doc_id", "version", F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"), following(1).alias("b"), following(2).alias("c"))).alias("at", "w"),
    )
    templates = F.broadcast(_template_runs(docs.sparkSession))
    same = (F.xxhash64("w.a", "w.b", "w.c") == F.col("run")) & (F.col("w.a") == F.col("t1")) & (F.col("w.b") == F.col("t2")) & (F.col("w.c") == F.col("t3"))
    # A text's first word stays without a match, to carry the text's length.
    hits = runs.join(templates, same, "left").where("template is not null or coalesce(at, 0) = 0")
    text = ["doc_id", "version", "n_words"]
    span = [*text, "template", "label", "phrase", "size"]
    diagonals = (
        hits.groupBy(*span, (F.col("at") - F.col("place")).alias("diagonal"), "place").agg(F.first("at").alias("at"))
        .groupBy(*span, "diagonal").agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    along = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(along)
    apart = F.when(F.col("phrase") | step.isNull() | (step > SHIFT), 1).otherwise(0)
    merged = (
        diagonals.withColumn("apart", apart).withColumn("group", F.sum("apart").over(along))
        .groupBy(*span, "group").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    score = F.least(F.col("votes") / (F.col("size") - 2), F.lit(1.0))
    length = F.col("last") + 3 - F.col("first")
    verified = F.when(F.col("phrase"), score == 1).otherwise((score >= COVERED) & (length <= 1.1 * F.col("size") + 2 * SHIFT))
    found = F.when(F.col("template").isNotNull() & verified, F.struct("label", "phrase", "first", (F.col("last") + 2).alias("last"), score.alias("score")))
    return merged.groupBy(*text).agg(F.collect_list(found).alias("spans")).drop("version")


def licenses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["first"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
