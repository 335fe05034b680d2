"""License notices, filter orders and loops of words against plain-Python statements of them.

Texts written here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from salesmart.llm import filter_audit, licenses, loops
from salesmart.llm.word_codes import mixed

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string, chunk string"


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    """Stored documents with nulls, plus empty, very long and repeated rows and an extra column."""
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr(
        "doc_id", "text", "lang", "'other' AS chunk")
    extra = [(10**9, "", "en", "x"), (10**9 + 1, "word " * 30_000, "en", "x"), (None, None, None, None),
             (10**9 + 2, " \n\t ", "de", "x"), (10**9 + 2, "All rights reserved, cc BY cc by", "de", "x"),
             (10**9 + 3, "All rights reserved, cc BY cc by", None, "x"),
             (10**9 + 3, "All rights reserved, cc BY cc by", None, "x")]
    return table.unionByName(spark.createDataFrame(extra, DOC)).cache()


def _by_row(rows, values):
    return sorted((str(r.doc_id), *values(r)) for r in rows)


def test_license_phrases(docs):
    lower = {i: i + 32 for i in range(65, 91)}

    def places(row):
        held = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").translate(lower)) if w]
        found = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(held))
                       if held[i:i + len(phrase.split())] == phrase.split())
        ends = (str(found[0][0]), str(found[-1][0])) if found else ("None", "None")
        return len(held), len(found), *ends, ",".join(sorted({label for _, label in found}))

    rows = licenses.license_report(docs).collect()
    got = _by_row(rows, lambda r: (r.n_words, r.n_base, str(r.first_word), str(r.last_word), r.base_labels))
    assert got == _by_row(docs.collect(), places)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in rows)


def test_license_notices_are_found_in_place(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "its associated documentation files, to deal in the Software without restriction")
    filler = "the cat sat on a mat and looked at it for a while "
    texts = [filler + "Released under the MIT License. " + filler, filler * 3 + grant, filler,
             "license mit under the released", filler + "license " + filler * 5 + " mit",
             "Licensed under CC BY-SA 4.0. " + filler * 200 + "Licensed under the Apache License, Version 2.0.",
             "mit license " * 3000]
    table = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts + [filler] * 40)], DOC)
    got = {r.doc_id: r.labels for r in licenses.license_report(table).collect()}
    assert [got[i] for i in range(7)] == ["mit", "mit", "", "", "", "apache-2.0,cc-by,cc-by-sa-4.0", "mit"]


def test_filter_orders(spark, docs, odd_dir):
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").select("doc_id", "quality", "toxic")
    labels = labels.unionByName(labels.limit(20))
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    rows = docs.collect()
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))

    def failed(r):
        text = r.text or ""
        held = WORDS.findall(text)
        checks = {"A": len(held) < 200, "B": 100 * len(set(held)) < 50 * len(held),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": r.doc_id is not None and r.doc_id > first[text]}
        return {name for name, fails in checks.items() if fails}

    judged = [(r.lang or "", failed(r), r.doc_id in good, r.doc_id in toxic) for r in rows]
    want, shapley = {}, {}
    for part in {j[0] for j in judged}:
        own = [j for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            for k, name in enumerate(order):
                gone = [j for j in own if j[1] & set(order[:k])]
                removed = [j for j in own if j not in gone and name in j[1]]
                want[part, "".join(order), k + 1] = (
                    len(own) - len(gone) - len(removed), len(removed), sum(name in j[1] for j in gone),
                    sum(j[1] == {name} for j in own), sum(j[2] for j in removed), sum(j[3] for j in removed))
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:]
           for r in filter_audit.filter_interactions(docs, labels).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0


def _runs(words):
    """Runs by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_word_runs():
    draw = random.Random(7)
    for _ in range(400):
        letters, words = draw.choice([1, 2, 3, 50]), []
        for _ in range(draw.randint(0, 6)):
            part = [draw.randrange(letters) for _ in range(draw.randint(1, 20))]
            words += (part * 120)[:draw.randint(1, 120)]
        got = loops.word_runs(mixed(np.array(words, dtype=np.uint64) + np.uint64(1)))
        assert [tuple(r) for r in got.tolist()] == _runs(words)


def test_loop_report(spark, docs):
    turning = [(5, "so it goes on " * 9 + "and stops", "en", ""), (6, "a b " * 11 + "a", "en", ""),
               (7, "x " + "a b " * 12 + "c " + "ä\x0bö\n" * 12, "en", ""), (8, "one two " * 20_000, "en", "")]
    table = docs.where("length(text) < 20000 OR text IS NULL").unionByName(spark.createDataFrame(turning, DOC))

    def stated(row):
        words = WORDS.findall(row.text or "")
        runs = _runs(words) if len(words) < 30_000 else [(0, 40_000, 2)]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        extra = {i for a, size, p in runs for i in range(a + p, a + size)}
        lines = "".join(f"{a},{size},{p}\n" for a, size, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in extra)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept)]
        return str((len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], *digests)),

    rows = loops.loop_report(table).collect()
    assert _by_row(rows, lambda r: (str(tuple(r)[1:]),)) == _by_row(table.collect(), stated)
    assert sum(r.n_runs > 0 for r in rows) >= 3
