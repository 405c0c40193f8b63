"""License notices found by diagonal voting.

Every run of GRAM words of every text is joined to the places of the same run in
the templates. A copied notice keeps the distance between its place in the text
and its place in the template, so its matches lie on one diagonal; an inserted or
missing word moves the rest to a neighbouring one. Votes are added up by diagonal,
neighbouring diagonals are merged into one span, and a span counts when it holds
enough of the template's runs. Some licenses differ in a single word, such as
"Lesser" or "NonCommercial": a span must hold just those of these words that its template has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.llm.decontamination import _left, with_text_key
from duecast.llm.words import ALNUM, find_words, slices
from duecast.session import materialize

GRAM = 3  # words
#: Words that a notice may have gained or lost between two neighbouring diagonals.
DRIFT = 3
MIN_COVERAGE = 0.6

#: Short phrases that must stand word for word, and the license that each names.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Wording of common license notices, and the license that each names.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License"),
    ("lgpl", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This work is licensed under the GNU Affero General Public License"),
    ("agpl", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution NonCommercial ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution NoDerivatives 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution NonCommercial NoDerivatives 4.0 International License"),
    ("cc0", "To the extent possible under law the author has waived all copyright and related or neighboring rights"),
    ("all-rights-reserved", "all rights reserved"),
]


#: Words that tell licenses with nearly the same wording apart, and what each says.
TELLING = {
    "lesser": "lesser",
    "affero": "affero",
    "sharealike": "sharealike",
    "alike": "sharealike",
    "noncommercial": "noncommercial",
    "commercial": "noncommercial",
    "noderivatives": "noderivatives",
    "noderivs": "noderivatives",
    "derivatives": "noderivatives",
    "derivs": "noderivatives",
}


def _telling_codes() -> np.ndarray:
    return find_words(pa.array(list(TELLING)), ALNUM).codes()


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The code of every run of GRAM words and of every telling word, with the place of its first word."""
    telling = _telling_codes()
    for part in slices(batches):
        words = find_words(part.column("text"), ALNUM)
        single = words.codes()
        codes, at = words.grams(GRAM, single)
        found = np.flatnonzero(np.isin(single, telling))
        codes, at = np.append(codes, single[found]), np.append(at, found)
        row = words.row[at]
        own = [part.column(name).take(pa.array(row)) for name in part.schema.names if name != "text"]
        names = [name for name in part.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*own, pa.array(at - words.first[row]), pa.array(codes.view("int64"))], names=[*names, "place", "gram"])


def _templates(spark, phrases, notices) -> DataFrame:
    """Places of the runs in the templates, with the number of runs and the telling words that a template has.

    Each telling word is a template of its own, numbered -1.
    """
    said = lambda text: sorted({TELLING[word] for word in text.lower().split() if word in TELLING})
    rows = [(n, label, text, exact, said(text)) for n, (label, text, exact) in enumerate(
        [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices])]
    kind = "template int, label string, exact boolean, telling array<string>"
    frame = spark.createDataFrame(rows, "template int, label string, text string, exact boolean, telling array<string>")
    grams = frame.mapInArrow(_grams, f"{kind}, place bigint, gram bigint")
    codes = spark.createDataFrame(list(zip(_telling_codes().view("int64").tolist(), TELLING.values())), "gram bigint, label string")
    grams = grams.join(codes.select("gram"), "gram", "left_anti").withColumn("runs", F.count("*").over(Window.partitionBy("template")))
    single = codes.select("gram", F.lit(-1).alias("template"), "label", F.lit(False).alias("exact"), F.array().cast("array<string>").alias("telling"), F.lit(0).alias("place"), F.lit(1).alias("runs"))
    return grams.unionByName(single).withColumnRenamed("place", "template_place")


def find_notices(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Spans of documents (doc_id, text) that name a license.

    Returns doc_id, text_key, template, label, exact (a phrase word for word), first_word
    and coverage, the share of the template's runs found in order. A template needs at
    least GRAM words. Equal rows give equal spans, listed once.
    """
    templates = _templates(docs.sparkSession, phrases, notices)
    grams = with_text_key(docs.select("doc_id", "text")).mapInArrow(_grams, "doc_id bigint, text_key bigint, place bigint, gram bigint")
    key = ["doc_id", "text_key", "template", "label", "exact", "runs", "telling"]
    # The templates are constants of this module or arguments, never data that grows.
    votes = (
        grams.join(F.broadcast(templates), "gram").distinct()
        .groupBy(*key, (F.col("place") - F.col("template_place")).alias("diagonal"))
        .agg(F.collect_set("template_place").alias("found"))
    )
    # Phrases, notices and telling words are all read from the votes, so the texts are scanned once.
    votes = materialize(votes, "license-votes")
    whole = votes.where("exact and size(found) = runs")
    # Votes on diagonals a few words apart belong to one notice with words added or left out.
    nth = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(nth) > DRIFT, F.lit(False)).cast("int")
    spans = (
        votes.where("not exact and template >= 0")
        .withColumn("apart", apart)
        .withColumn("span", F.sum("apart").over(nth)).groupBy(*key, "span")
        .agg(F.min("diagonal").alias("diagonal"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
             F.min(F.col("diagonal") + F.array_min("found")).alias("first"), F.max(F.col("diagonal") + F.array_max("found")).alias("last"))
        .where(F.size("found") >= F.col("runs") * MIN_COVERAGE)
    )
    words = votes.where("template = -1").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(F.col("diagonal").alias("place"), "label")).alias("words"))
    inside = F.filter("words", lambda w: w["place"].between(F.col("first") - GRAM, F.col("last") + 2 * GRAM - 1))
    said = F.array_sort(F.array_distinct(F.transform(F.coalesce(inside, F.array()), lambda w: w["label"])))
    spans = _left(spans, words, ["doc_id", "text_key"]).where(said == F.col("telling"))
    return whole.unionByName(spans.select(*whole.columns)).select(
        "doc_id", "text_key", "template", "label", "exact",
        F.greatest(F.lit(0), F.col("diagonal") + F.when(F.col("exact"), 0).otherwise(F.array_min("found"))).alias("first_word"),
        (F.size("found") / F.col("runs")).alias("coverage"),
    )


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the phrases found word for word, all licenses named, and the best coverage.

    Texts that are null or have no words name no license.
    """
    found = find_notices(docs)
    exact = F.when(F.col("exact"), F.col("first_word"))
    by_doc = found.groupBy("doc_id", "text_key").agg(
        F.count(exact).alias("n_base"),
        F.min(exact).alias("first_word"),
        F.max(exact).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    counted = with_text_key(docs.select("doc_id", "text")).select(
        "doc_id", "text_key", F.coalesce(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("bigint").alias("n_words")
    )
    return _left(counted, by_doc, ["doc_id", "text_key"]).select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
        F.coalesce(F.array_join("base_labels", ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("labels", ","), F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
