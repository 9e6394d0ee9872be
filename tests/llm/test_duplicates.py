"""Exact and near duplicates against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linework.llm import exact_dedup, simhash
from linework.llm.components import components

SCHEMA = "doc_id long, text string, fingerprint string, row long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("frequent", [1, 256])
def test_exact_copies(spark, frequent):
    rows = [(5, "a b"), (2, "a \t b"), (9, "a\nb"), (3, ""), (4, None), (7, "c"), (7, "c"), (None, "c"), (8, " a b")]
    out = exact_dedup.mark_duplicates(table(spark, rows), frequent=frequent).collect()
    assert sorted((r["doc_id"] or -1, r["keep_id"], r["group_size"]) for r in out) == sorted(
        [(5, 2, 3), (2, 2, 3), (9, 2, 3), (3, 3, 2), (4, 3, 2), (7, 7, 3), (7, 7, 3), (-1, 7, 3), (8, 8, 1)])
    assert sorted(r["doc_id"] for r in out if r["kept"]) == [2, 3, 7, 8]


def test_dropping_keeps_columns_and_one_copy_of_a_repeated_row(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b")])
    left = exact_dedup.drop_marked(docs, exact_dedup.mark_duplicates(docs))
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, "a"), (3, "b")]


def test_components(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(220)] + [(500, i) for i in range(501, 560)] + [(None, 1)]
    root = list(range(600))
    for _ in range(600):
        before = root.copy()
        for a, b in links[:-1]:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: root[n] for link in links[:-1] for n in link}


@pytest.mark.parametrize("block", [1 << 16, 16])
def test_links_connect_everything_within_the_radius(spark, block):
    """Also where a bucket is larger than one block and is compared block by block."""
    random.seed(4)
    centres = [random.getrandbits(64) for _ in range(60)]
    near = lambda c: c ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 4)))
    prints = sorted({*centres, *(near(c) for c in centres[:20]), *(near(centres[0]) for _ in range(120)), 0, 1, (1 << 64) - 1})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, block).collect()
    values = np.array(prints, np.uint64)
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    place = {p: i for i, p in enumerate(signed)}

    def groups(pairs):
        label = np.arange(len(prints))
        a, b = np.array(pairs, int).reshape(-1, 2).T
        return simhash.join_labels(label, a, b).tolist()

    assert groups([(place[r["a"]], place[r["b"]]) for r in links]) == groups(np.argwhere(close))


def test_blocks_of_a_large_bucket_keep_the_limit():
    """Also the last block, where its rows arrive together with the next bucket. Any two blocks then fit
    into one comparison, which refuses what is larger instead of leaving it out."""
    buckets = np.repeat([1, 2], [36, 3])
    rows = pa.record_batch({"bucket": buckets, "fingerprint": np.arange(39) << 20, "part": np.zeros(39, np.int64)})
    batches = [rows.slice(start, 13) for start in (0, 13, 26)]
    found = pa.Table.from_batches(simhash.link_sorted(4, 16)(batches)).to_pylist()
    blocks = Counter(r["part"] for r in found if r["bucket"] == 1)
    assert sum(blocks.values()) == 36 and max(blocks.values()) <= 16
    with pytest.raises(ValueError, match="more than 32"):
        list(simhash.link_sorted(4, 32, divide=False)(batches))


def test_near_duplicates_and_texts_without_words(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(4, long), (9, long.upper()), (2, long + " end"), (6, "quite another text with its own words"), (8, None), (7, " \n"), (3, "one")]
    out = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert out[9]["fingerprint"] == out[4]["fingerprint"] and out[9]["component_id"] == out[4]["component_id"]
    distance = int(out[2]["fingerprint"], 16) ^ int(out[4]["fingerprint"], 16)
    assert (out[2]["component_id"] == out[4]["component_id"]) == (distance.bit_count() <= 4)
    assert out[8]["fingerprint"] == "0" * 16 and out[8]["component_id"] == out[7]["component_id"] == 7
    assert out[6]["component_id"] == 6
    assert simhash.near_duplicates(table(spark, rows).limit(0)).count() == 0
