"""License notices in texts, found by the diagonals on which they meet known wordings.

Every two neighbouring words of a text are looked up in the positions of the known
wordings.  Words of one notice keep their distance to the wording: they share a
diagonal.  Left-out or added words move the rest to a diagonal near by, so
neighbouring diagonals are merged, and a span counts when it holds enough of the
wording.  The names of licenses are wordings as well, but must be complete.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names of licenses: (wording, label).
NAMES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

# Notices as their licenses ask to state them: (wording, label).
NOTICES = [
    ("licensed under the apache license version 2 0", "apache"),
    ("licensed under the apache license version 2 0 the license you may not use this file except "
     "in compliance with the license you may obtain a copy of the license at", "apache"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files the software to deal in the software without restriction",
     "mit"),
    ("this program is free software you can redistribute it and or modify it under the terms of the "
     "gnu general public license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted", "isc"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
]

#: Share of a notice's word pairs that a span must hold.
ENOUGH = 0.75
#: Diagonals merged when at most so far apart.
NEAR = 3


def _words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _pairs(words: DataFrame, position: str) -> DataFrame:
    """One row per word with its successor and the hash of both."""
    following = F.get("words", F.col(position) + 1)
    return words.withColumn("following", following).withColumn(
        "pair", F.xxhash64("word", "following"))


def _wordings(spark: SparkSession) -> DataFrame:
    """Positions of all word pairs of the known wordings; their number is fixed by the lists above."""
    rows = [F.struct(F.lit(number).alias("wording"), F.lit(text).alias("text"),
                     F.lit(label).alias("label"), F.lit(text_of is NAMES).alias("is_name"))
            for number, (text_of, (text, label)) in enumerate(
                (source, entry) for source in (NAMES, NOTICES) for entry in source)]
    wordings = spark.range(1).select(F.explode(F.array(*rows)).alias("w")).select("w.*")
    words = wordings.withColumn("words", _words(F.col("text"))).select(
        "*", F.posexplode("words").alias("at", "word"))
    return (_pairs(words, "at").where(F.col("following").isNotNull())
            .select("wording", "label", "is_name", "at", (F.size("words") - 1).alias("size"),
                    "pair", F.col("word").alias("_word"), F.col("following").alias("_following")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and ``found`` of every document.

    ``found`` lists (label, is_name, start, end, share): the words that a name or
    notice covers, counted from 0, and how much of the wording they hold.

    NULL, empty and blank texts have no words.  Rows that repeat a doc_id count as
    one document, so they must hold the same text; so do all rows without a doc_id.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
    places = _pairs(texts.select("*", F.posexplode_outer("words").alias("place", "word")), "place")
    known = F.broadcast(_wordings(docs.sparkSession))
    same = ((places.pair == known.pair) & (places.word == known._word)
            & (places.following == known._following))
    # A text's first word stays even if it meets no wording, so that every document has a row.
    hits = (places.join(known, same, "left")
            .where(F.col("wording").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), "wording", "label",
                    "is_name", "size", "at", "place")
            .repartition("doc_id"))

    diagonals = hits.groupBy("doc_id", "wording", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("is_name").alias("is_name"), F.first("size").alias("size"),
        F.collect_set("at").alias("met"), F.min("place").alias("start"), F.max("place").alias("last"))
    order = Window.partitionBy("doc_id", "wording").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    opens = F.when(apart <= F.when(F.col("is_name"), 0).otherwise(NEAR), 0).otherwise(1)
    spans = (diagonals.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
             .groupBy("doc_id", "wording", "span").agg(
                 F.max("n_words").alias("n_words"), F.first("label").alias("label"),
                 F.first("is_name").alias("is_name"),
                 F.min("start").cast("long").alias("start"),
                 (F.max("last") + 2).cast("long").alias("end"),
                 (F.size(F.array_distinct(F.flatten(F.collect_list("met")))) / F.first("size"))
                 .alias("share")))
    enough = F.col("share") >= F.when(F.col("is_name"), 1.0).otherwise(ENOUGH)
    span = F.when(enough, F.struct("label", "is_name", "start", "end", "share"))
    return spans.groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                       F.array_sort(F.collect_list(span)).alias("found"))
