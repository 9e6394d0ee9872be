"""Benchmark passages against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from linework.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(text, items, size):
    own, covered, found = words(text), set(), set()
    for item_id, item in items:
        terms = words(item)
        for start in range(max(1, len(terms) - size + 1) if terms else 0):
            window = terms[start:start + size]
            for place in range(len(own) - len(window) + 1):
                if own[place:place + len(window)] == window:
                    covered.update(range(place, place + len(window)))
                    found.add(item_id)
    return len(own), len(covered), sorted(str(i) for i in found if i is not None)


def find(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, position long")
    items = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string")
    return decontamination.find_passages(docs, items, **options)


def test_against_brute_force(spark):
    """Few different words, so that windows repeat, overlap and often share all their terms."""
    random.seed(5)
    text = lambda n: " ".join(random.choices(["a", "b", "É", "é", "x1"], [9, 3, 1, 1, 1], k=n))
    items = [(i, text(random.randint(1, 9))) for i in range(12)] + [(20, None), (21, " ,."), (22, "a a a a a a"), (3, "b É"), (None, "x1 x1")]
    docs = [(i, text(random.randint(0, 60))) for i in range(40)] + [(50, None), (51, ""), (52, "a " * 500), (53, "B,é!X1"), (7, text(30))]
    found = find(spark, docs, items, size=4).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in found) == sorted(
        (i, *expected(t, items, 4)) for i, t in docs)
    row = next(r for r in found if r["doc_id"] == 52)
    assert len(row["spans"]) >= 495 and all(s["length"] <= 4 for s in row["spans"])


def test_windows_with_words_put_in_or_left_out_are_near(spark):
    passage = "the quick brown fox jumps over a lazy dog near river banks"
    docs = [(1, f"so {passage} then"), (2, passage.replace("jumps", "jumps far")), (3, "fox jumps dog"), (4, " ".join(reversed(passage.split()))),
            (5, "quick brown foxes jump over dogs near river banks")]
    found = {r["doc_id"]: r for r in find(spark, docs, [(9, passage)], size=10).collect()}
    assert (found[1]["item_ids"], found[1]["near_item_ids"], found[1]["n_hit"]) == (["9"], [], 12)
    assert (found[2]["item_ids"], found[2]["near_item_ids"]) == ([], ["9"])
    assert all(found[i]["item_ids"] == found[i]["near_item_ids"] == [] for i in (3, 4))


def test_no_rows(spark):
    assert find(spark, [], [(1, "a b")]).count() == 0
    assert find(spark, [(1, "a b")], []).select("n_words", "n_hit", F.size("item_ids")).first() == (2, 0, 0)
