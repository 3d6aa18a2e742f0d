"""License notices in documents, found by diagonal voting.

Documents and templates are cut into overlapping runs of words.  A run of a
document that equals one of a template votes for their diagonal: the place in
the document where the template would begin.  Votes of a verbatim notice all
fall on one diagonal; an inserted or missing word moves the rest to a
neighbouring one, so neighbouring diagonals are merged.  A span counts if enough
of the template's words stand in it and enough of its own words belong to the
template.

Everything is a column expression, a join or an aggregation.  Documents are read
once, and only votes and one short row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Words per run: single notices need short ones, and in paragraphs long ones leave out common phrases.
SHORT_RUN, LONG_RUN = 2, 5
#: Templates of so many words are paragraphs.
PARAGRAPH = 12
#: Runs of templates that are sent to all executors; more are joined by a shuffle.
BROADCAST_RUNS = 100_000
#: Share of the words of a template and of its span that must agree.
LEAST_SHARE = 0.9

#: Labels and wording of common license notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def license_words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits, A-Z lower-cased, and of all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def _runs(words: Column, width: int) -> Column:
    """Hash and place of each run of `width` words; hashes of the last, shorter runs equal none of a full run."""
    return F.transform(words, lambda word, i: F.struct(i.alias("place"), F.xxhash64(
        F.lit(width), word, *[F.get(words, i + n) for n in range(1, width)], i + width <= F.size(words)).alias("run")))


def _template_runs(templates: DataFrame) -> DataFrame:
    """``run, template, template_words, width, at`` for each run of each distinct template."""
    words = templates.select("label", license_words(F.col("phrase")).alias("words")).where("size(words) >= 2").distinct()
    short = F.size("words") < PARAGRAPH
    runs = F.when(short, _runs(F.col("words"), SHORT_RUN)).otherwise(_runs(F.col("words"), LONG_RUN))
    return (words.select(F.struct("label", F.array_join("words", " ").alias("phrase")).alias("template"),
                         F.size("words").alias("template_words"), F.when(short, SHORT_RUN).otherwise(LONG_RUN).alias("width"),
                         F.explode(runs).alias("r"))
            .where("r.place + width <= template_words")
            .select("r.run", "template", "template_words", "width", F.col("r.place").alias("at")))


def _covered(places: Column, width: Column) -> Column:
    """How many words some runs cover together."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + width - 1)))))


def license_spans(docs: DataFrame, templates: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, n_words, spans`` for each row of the documents, also for repeated rows and NULL ids.

    `templates` has ``label`` and ``phrase`` (two words at least; shorter and NULL ones find nothing).  A span has
    ``label``, ``phrase`` (the template's words), ``first_word`` and ``last_word`` (places from 0) and ``share``, the
    smaller of the shares of agreeing words in the template and in the span.  Templates of fewer than ten words only match
    verbatim by default.  NULL and empty texts have no words and no spans.
    """
    listed = _template_runs(templates)
    if listed.count() <= BROADCAST_RUNS:
        listed = F.broadcast(listed)
    # The array around the words makes Spark split each text once, not once per run.
    runs = F.transform(F.array(license_words(F.col("text"))), lambda words: F.concat(
        F.array(F.struct(F.size(words).alias("place"), F.lit(None).cast("long").alias("run"))),
        _runs(words, SHORT_RUN), _runs(words, LONG_RUN)))[0]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_column}`").alias("doc_id"),
                       F.col(f"`{text_column}`").alias("text"))
    found = rows.select("row", "doc_id", F.explode(runs).alias("r")).select("row", "doc_id", "r.*").join(listed, "run", "left")
    # The NULL run of each document carries its number of words.
    votes = (found.where("at IS NOT NULL OR run IS NULL")
             .groupBy("row", "doc_id", "template", "template_words", "width", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_list("at").alias("at"), F.max(F.when(F.col("run").isNull(), F.col("place"))).alias("n_words")))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.floor(F.col("template_words") / 8)
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("span", F.sum("apart").over(along))
              .groupBy("row", "doc_id", "template", "template_words", "width", "span")
              .agg(F.flatten(F.collect_list("at")).alias("at"), F.max("n_words").alias("n_words"),
                   F.flatten(F.collect_list(F.transform("at", lambda a: a + F.col("diagonal")))).alias("places")))
    first, last = F.array_min("places"), F.array_max("places") + F.col("width") - 1
    share = F.least(_covered(F.col("at"), F.col("width")) / F.col("template_words"),
                    _covered(F.col("places"), F.col("width")) / (last - first + 1))
    span = F.struct("template.label", "template.phrase", first.cast("long").alias("first_word"),
                    last.cast("long").alias("last_word"), share.alias("share"))
    return (merged.select("row", "doc_id", "n_words", F.when(F.col("template").isNotNull(), span).alias("found"))
            .groupBy("row", "doc_id")
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 F.sort_array(F.collect_list(F.when(F.col("found.share") >= least_share, F.col("found")))).alias("spans"))
            .drop("row"))
