"""Find licence statements in texts by diagonal voting.

Known statements are templates of a few words to a few lines.  All word pairs of
all texts are joined to the pairs of the templates.  A hit at word ``i`` of a text
and pair ``j`` of a template votes for the diagonal ``i - j``, where the statement
would start.  A statement that is quoted exactly puts all its votes on one
diagonal; inserted or missing words move later votes to a neighbouring one, so
near diagonals are merged.  A span counts if enough of its template's pairs were
met there, none of them twice.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases that must occur word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening statements of common licences, and how they are labelled.
STATEMENTS = {
    "apache-2.0": [
        "licensed under the apache license version 2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by-nc-4.0": ["licensed under cc by nc 4.0"],
    "cc-by-sa-4.0": [
        "licensed under cc by sa 4.0",
        "this work is licensed under a creative commons attribution sharealike 4.0 international license",
    ],
    "gpl-3.0": [
        "licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mit-notice": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "public-domain": ["this is free and unencumbered software released into the public domain"],
}

#: Share of a statement's word pairs that must be met, and how far apart merged diagonals lie.
COVERAGE = 0.8
SLACK = 3


def _template_pairs(spark: SparkSession, phrases: dict[str, str], statements: dict[str, list[str]]) -> DataFrame:
    """One row for each word pair of each template: a table whose size the templates fix."""
    templates = [(text, label, True) for text, label in phrases.items()]
    templates += [(text, label, False) for label, texts in statements.items() for text in texts]
    rows = []
    for number, (text, label, exact) in enumerate(templates):
        words = re.findall(WORD, text)
        rows += [
            {"template": number, "label": label, "exact": exact, "pairs": len(words) - 1, "offset": i, "first": a, "second": b}
            for i, (a, b) in enumerate(zip(words, words[1:]))
        ]
    kind = "array<struct<template:int,label:string,exact:boolean,pairs:int,offset:int,first:string,second:string>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    statements: dict[str, list[str]] = STATEMENTS,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Licence labels of every row of ``docs``.

    Returns the key, ``n_words``, ``n_base`` (places where a phrase stands word
    for word), ``first_word`` and ``last_word`` (their smallest and largest start;
    null without any), ``base_labels`` (of phrases), ``labels`` (of statements as
    well; both distinct, sorted and joined by commas) and ``score``, the best
    share of a template that was met.  A null text counts as empty.  Repeated
    rows and null keys are kept; other columns are left out.  A phrase needs two
    words at least.
    """
    pairs = _template_pairs(docs.sparkSession, phrases, statements)
    read = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), words_of(F.col(text)).alias("words"))
    # Place -1 stands for the text itself, so texts without any hit stay.
    places = F.sequence(F.lit(-1), F.greatest(F.size("words") - 2, F.lit(-1)))
    spots = read.select(
        "key", "print", F.size("words").alias("n_words"),
        F.explode(
            F.transform(
                places,
                lambda i: F.struct(
                    i.alias("at"),
                    F.when(i >= 0, F.get("words", i)).alias("first"),
                    F.when(i >= 0, F.get("words", i + 1)).alias("second"),
                ),
            )
        ).alias("pair"),
    ).select("key", "print", "n_words", "pair.*")
    hits = spots.join(F.broadcast(pairs), ["first", "second"], "left").where("template IS NOT NULL OR at = -1")
    # Votes per diagonal.  Rows that repeat vote together; each of them gets the result.
    diagonals = (
        hits.groupBy("key", "print", "n_words", "template", "label", "exact", "pairs", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.collect_set("offset").alias("met"), F.count("*").alias("rows"))
    )
    text_key = ["key", "print", "n_words"]
    along = Window.partitionBy(*text_key, "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > SLACK, F.lit(True)) | F.col("exact")
    spans = (
        diagonals.withColumn("span", F.sum(apart.cast("int")).over(along))
        .groupBy(*text_key, "template", "label", "exact", "pairs", "span")
        .agg(
            F.min("start").alias("start"), F.max("rows").alias("rows"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("met")))) / F.col("pairs")).alias("share"),
        )
    )
    is_text = F.col("template").isNull()
    base = F.col("exact") & (F.col("share") == 1)
    learned = ~F.col("exact") & (F.col("share") >= COVERAGE)
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    results = spans.groupBy(*text_key).agg(
        F.max(F.when(is_text, F.col("rows"))).alias("copies"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(base | learned, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(base | learned, F.col("share"))), F.lit(0.0)).alias("score"),
    )
    return results.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("key").alias(key), F.col("n_words").cast("long"), "n_base", "first_word", "last_word",
        "base_labels", "labels", "score",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
