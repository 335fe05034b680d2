"""License notices in texts, found by their rarest words.

Most words of a license notice are common, but a few hardly occur elsewhere.
An index holds where in each known notice its rarest words stand, rare by the
number of documents that hold them. A text looks up the rare license words
that it has; where several of them stand as far apart as in a notice, the
notice may begin there, and it counts once its key phrases are found word for
word. Everything but the word counts happens within the row, without a
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from math import log
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import whole

# Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices by label; phrases in brackets must stand in a text word for word.
NOTICES = [
    ("mit", "[MIT License]"),
    ("mit", "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software "
            "and associated documentation files (the Software), [to deal in the Software without restriction]"),
    ("apache-2.0", "[Apache License, Version 2.0]"),
    ("gpl-2.0", "[GNU General Public License, version 2]"),
    ("gpl-3.0", "[GNU General Public License, version 3]"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "[GNU General Public License as published by the Free Software Foundation]"),
    ("lgpl", "[GNU Lesser General Public License]"),
    ("agpl", "[GNU Affero General Public License]"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("bsd", "[Redistribution and use in source and binary forms], with or without modification, are permitted "
            "provided that the [following conditions are met]"),
    ("isc", "Permission to [use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted]"),
    ("cc-by-4.0", "[CC BY 4.0]"),
    ("cc-by-sa-4.0", "[CC BY-SA 4.0]"),
    ("cc-by-nc-4.0", "[CC BY-NC 4.0]"),
    ("cc-by-nd-4.0", "[CC BY-ND 4.0]"),
    ("cc-by-4.0", "This work is licensed under a [Creative Commons Attribution 4.0 International License]"),
    ("cc0", "[Creative Commons] Zero, [CC0 1.0 Universal] Public Domain Dedication"),
    ("unlicense", "This is free and unencumbered software [released into the public domain]"),
    ("reserved", "[All rights reserved]"),
]
RAREST = 6
LEAST_SCORE = 0.6
SLACK = 5

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def notice_words(text: str) -> list[str]:
    """Words of a text in lower case: runs of letters a-z, digits and characters beyond ASCII."""
    return [w for w in re.split(_NOT_WORD, text.lower()) if w]


def _text_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NOT_WORD), "")


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def rare_word_weights(docs: DataFrame) -> dict[str, float]:
    """Weight of each word of the notices: the logarithm of how rare it is among ``docs``.

    The notices' words, a few hundred, are all that reaches the driver.
    """
    known = sorted({w for _, text in NOTICES for w in notice_words(text)})
    held = F.array_intersect(_text_words(whole("text")), _strings(known))
    # The empty string is in every row and counts the documents.
    counts = (docs.select(F.explode(F.concat(held, _strings([""]))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("docs")).collect())
    seen = {r.word: r.docs for r in counts}
    return {w: log(1 + seen.get("", 0) / (1 + seen.get(w, 0))) + 0.01 for w in known}


def notice_index(weights: dict[str, float], rarest: int = RAREST) -> Column:
    """Array of the notices: label, size in words, key phrases, and where their ``rare`` words stand.

    ``weight`` is a word's share of the weights of the notice's ``rarest``
    words. The first ``anchors`` of them weigh so much that no notice reaches
    the least score without one of them.
    """
    notices = []
    for label, text in NOTICES:
        found = notice_words(text)
        rare = sorted(set(found), key=lambda w: (-weights[w], w))[:rarest]
        total = sum(weights[w] for w in rare)
        shares = [weights[w] / total for w in rare]
        anchors = next(k for k in range(1, len(rare) + 1) if sum(shares[k:]) < LEAST_SCORE)
        notices.append(F.struct(
            F.lit(label).alias("label"), F.lit(len(found)).alias("size"), F.lit(anchors).alias("anchors"),
            _strings([f" {' '.join(notice_words(p))} " for p in re.findall(r"\[(.*?)\]", text)]).alias("phrases"),
            F.array(*[F.struct(F.lit(w).alias("word"), F.lit(found.index(w)).alias("place"),
                               F.lit(share).alias("weight")) for w, share in zip(rare, shares)]).alias("rare")))
    return F.array(*notices)


def _weight(rare: Column, held: Callable[[Column], Column]) -> Column:
    return F.aggregate(F.filter(rare, held), F.lit(0.0), lambda total, r: total + r["weight"])


def _starts(notice: Column) -> Column:
    """Word numbers at which the notice may begin, by the places of its anchors."""
    anchors = F.slice(notice["rare"], F.lit(1), notice["anchors"])
    return F.array_distinct(F.flatten(F.transform(anchors, lambda r: F.transform(
        F.filter("_places", lambda p: p["word"] == r["word"]), lambda p: p["place"] - r["place"]))))


def _judged(notice: Column, start: Column) -> Column:
    """(label, start, score) if the notice stands at ``start``, give or take a few words; else null."""
    part = lambda first, size: F.slice("_words", F.greatest(first, F.lit(0)) + 1, size)
    in_place = _weight(notice["rare"], lambda r: F.array_contains(
        part(start + r["place"] - SLACK, F.lit(2 * SLACK + 1)), r["word"]))
    around = F.concat(F.lit(" "), F.array_join(
        part(start - SLACK, notice["size"] + 2 * SLACK), " "), F.lit(" "))
    return F.when((in_place >= LEAST_SCORE) & F.forall(notice["phrases"], lambda p: F.contains(around, p)), F.struct(
        notice["label"].alias("label"), start.alias("start"), F.least(in_place, F.lit(1.0)).alias("score")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``notices`` of every document.

    ``phrases`` lists the places (start, label) where a phrase of ``PHRASES``
    stands, ``notices`` the known notices (label, start, score); starts are
    word numbers from 0. The score is the weight of the notice's rare words
    that stand in their place. Null texts are empty, repeated rows keep a row
    each, an empty table gives no rows, and other columns are left out.
    """
    weights = rare_word_weights(docs)
    rare = _strings(sorted(weights))
    rows = docs.select("doc_id", _text_words(whole("text")).alias("_words"))
    rows = rows.withColumn("_held", F.array_intersect("_words", rare))
    rows = rows.withColumn("_likely", F.filter(notice_index(weights), lambda n: _weight(
        n["rare"], lambda r: F.array_contains("_held", r["word"])) >= LEAST_SCORE))
    rows = rows.withColumn("_anchors", F.flatten(F.transform("_likely", lambda n: F.transform(
        F.slice(n["rare"], F.lit(1), n["anchors"]), lambda r: r["word"]))))
    place = lambda w, i: F.when(F.array_contains("_anchors", w), F.struct(w.alias("word"), i.alias("place")))
    rows = rows.withColumn("_places", F.when(F.size("_likely") > 0, F.array_compact(F.transform("_words", place))))
    matches = F.flatten(F.transform("_likely", lambda n: F.transform(_starts(n), lambda start: _judged(n, start))))
    return rows.select("doc_id", F.size("_words").cast("long").alias("n_words"), _phrase_places().alias("phrases"),
                       F.array_compact(F.coalesce(matches, F.array())).alias("notices"))


def _phrase_places() -> Column:
    """(start, label) of every phrase of ``PHRASES`` in ``_words``."""
    possible, labels = F.lit(False), []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        possible |= F.size(F.array_intersect("_held", _strings(parts))) == len(parts)
        labels.append((parts, label))

    def label_at(word: Column, i: Column) -> Column:
        starting = [F.when(reduce(and_, [word == parts[0], *[
            F.get("_words", i + k) == parts[k] for k in range(1, len(parts))]]), F.lit(label))
            for parts, label in labels]
        return F.struct(i.cast("long").alias("start"), F.coalesce(*starting).alias("label"))

    places = F.filter(F.transform("_words", label_at), lambda place: place["label"].isNotNull())
    return F.when(possible, places).otherwise(F.array())


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: words, places of license phrases, and labels of phrases and notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    phrases alone, ``labels`` also the notices. ``score`` is that of the best
    notice, 0 without one.
    """
    joined = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(
        *[F.transform(found, lambda f: f["label"]) for found in lists]))), ",")
    starts = F.transform("phrases", lambda p: p["start"])
    best = F.array_max(F.transform("notices", lambda n: n["score"]))
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined("phrases").alias("base_labels"), joined("phrases", "notices").alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))
