"""The manifest against a plain recursive version, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from linework.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root and for each node its siblings as (sibling is left, digest or None)."""
    paths = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            other = place ^ 1
            path.append((other < place, nodes[other] if other < len(nodes) else ""))
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], paths


def plain_manifest(rows):
    """{(doc_id, leaf): (subroot, root, proof, folded root)} of (doc_id, lang, leaf, claimed) rows."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0], r[2])) for lang in langs]
    trees = [plain_tree([r[2] for r in g]) for g in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    out = {}
    for group, (subroot, paths), top in zip(groups, trees, above, strict=True):
        for (doc_id, _, leaf, claimed), path in zip(group, paths, strict=True):
            for left, other in path + top:
                claimed = h(other, claimed) if left else h(claimed, other)
            out[doc_id, leaf] = subroot, root, h(*(other for _, other in path + top)), claimed
    return out


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_against_plain_version(spark, bits):
    sizes = {None: 1, "": 2, "de": 37, "en": 8, "Ü": 3}
    rows = [(n * 100 + i * 3, lang, h(str(lang), str(i)), h("changed" if i % 5 == 1 else str(lang), str(i)))
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    table = spark.createDataFrame([(*r, "x") for r in reversed(rows)],
                                  "doc_id long, lang string, leaf string, claimed string, tree string")
    expected = plain_manifest(rows)
    found = merkle.manifest(table, bits).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) == expected[r["doc_id"], r["leaf"]]
        assert r["verified"] == (r["folded_root"] == r["root"])
    assert sum(not r["verified"] for r in found) == sum(leaf != claimed for _, _, leaf, claimed in rows) > 0


def test_one_row_repeated_rows_and_none(spark):
    schema = "doc_id long, lang string, leaf string, claimed string"
    one = merkle.manifest(spark.createDataFrame([(1, "en", "a", "a")], schema)).first()
    assert (one["subroot"], one["root"], one["proof_sha256"], one["verified"]) == ("a", "a", h(), True)
    same = merkle.manifest(spark.createDataFrame([(1, "en", "a", "a")] * 3 + [(None, "en", "b", "b")], schema)).collect()
    assert len(same) == 4 and all(r["verified"] for r in same)
    assert {r["root"] for r in same} == {h(h("b", "a"), h("a", "a"))}
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0


def test_leaf_digests_tell_nulls_and_field_borders_apart(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(1, "a", None, 3, "bé"), (1, "a", "", 3, "bé"), (1, "", "a", 3, "bé"), (None, None, None, None, None)]
    found = [r[0] for r in spark.createDataFrame(rows, schema).select(merkle.leaf_digest()).collect()]
    assert found == [h("1:1", "1:a", "-", "1:3", "3:bé"), h("1:1", "1:a", "0:", "1:3", "3:bé"),
                     h("1:1", "0:", "1:a", "1:3", "3:bé"), h("-----")]
