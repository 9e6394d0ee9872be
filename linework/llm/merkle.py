"""Merkle manifest of a table of documents: one root digest for all rows, and a proof for each row.

Rows form one tree per language, and the roots of these trees form a tree of their own. Rows are numbered
by a distributed sort and dealt into superblocks of consecutive numbers. Each superblock is reduced to its
top node on its own; the few top nodes are reduced in the same way until one root is left. On the way
back every superblock is cogrouped with the nodes outside it that its proofs need, so proofs are joined and
folded where the rows lie. A language that holds most rows is just more superblocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.lookup import join_broadcast_inner
from linework.operators.order import with_position
from linework.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, position long, size long, digest string"
#: ``path`` holds a step for each level: ``<`` or ``>`` and the digest of the left or right sibling, or ``-``.
PATHS = "of_tree string, of_block long, path string, subroot string, root string"
PROOFS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each as byte count, colon and value, or ``-`` where it is null.

    ``changed`` gives other values for some fields, to digest a row as somebody else delivered it.
    """
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def layers(nodes: list[str], size: int, bits: int) -> Iterator[list[str]]:
    """``nodes`` and the layers above them within their superblock, in a tree that is ``size`` nodes wide."""
    yield nodes
    for _ in range(min(bits, (size - 1).bit_length())):
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        yield nodes


def sibling_steps(table: pd.DataFrame, bits: int) -> list[list[str]]:
    """For each node of a superblock, in order of position, the steps of its path up to the top node."""
    inner = list(layers(table["digest"].tolist(), int(table["size"].iloc[0]), bits))[:-1]
    steps = []
    for i in range(len(table)):
        own = []
        for layer in inner:
            other = i ^ 1
            own.append("-" if other >= len(layer) else ("<" if other < i else ">") + layer[other])
            i >>= 1
        steps.append(own)
    return steps


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for step in path:
        leaf = digest(step[1:] + leaf if step[0] == "<" else leaf + step[1:])
    return leaf


def block(bits: int) -> Column:
    return F.shiftright("position", bits).alias("block")


def climb(nodes: DataFrame, widest: int, bits: int) -> list[DataFrame]:
    """``nodes`` and the tables of top nodes above them, until each tree is down to its root."""

    def top(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("position")
        size, position = int(table["size"].iloc[0]), int(table["position"].iloc[0]) >> bits
        *_, last = layers(table["digest"].tolist(), size, bits)
        return pd.DataFrame({"tree": table["tree"].iloc[:1], "position": position, "size": -(-size >> bits), "digest": last})

    tables = [nodes]
    while widest > 1:
        nodes = materialize(nodes.select("tree", "position", "size", "digest").groupBy("tree", block(bits))
                            .applyInPandas(top, NODES))
        tables.append(nodes)
        widest = -(-widest >> bits)
    return tables


def descend(tables: list[DataFrame], outer: DataFrame, bits: int) -> DataFrame:
    """Paths of the lowest of ``tables``; ``outer`` holds those of the highest one."""

    def extend(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        rest = above["path"].iloc[0]
        return pd.DataFrame({"of_tree": nodes["tree"], "of_block": nodes["position"],
                             "path": [" ".join([*own, rest]).strip() for own in sibling_steps(nodes, bits)],
                             "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0]})

    for nodes in reversed(tables[:-1]):
        outer = nodes.groupBy("tree", block(bits)).cogroup(outer.groupBy("of_tree", "of_block")).applyInPandas(extend, PATHS)
    return outer


def manifest(leaves: DataFrame, bits: int = 12) -> DataFrame:
    """One row per row of ``leaves``: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaves`` has doc_id, lang, leaf and claimed: the row's digest (see ``leaf_digest``) and that of the copy
    to verify. ``folded_root`` follows from ``claimed`` and the siblings of ``leaf``; a copy is ``verified`` if
    that is the root. ``proof_sha256`` is the digest of these siblings, lowest first. Rows are ordered by doc_id
    within a language and languages bytewise, nulls first; rows with equal ids by their digest, so repeated rows
    are leaves of their own and the root never depends on the order of the input. A superblock has 2 ** ``bits``
    rows. No rows give no rows.
    """
    leaves = materialize(leaves.select(
        F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0")).alias("tree"),  # a null language is a tree too
        F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "claimed"))
    placed = with_position(leaves, [("tree", "asc"), ("doc_id", "asc"), ("digest", "asc"), ("claimed", "asc")], "place")
    trees = materialize(placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")))
    rows = join_broadcast_inner(placed, trees, "tree").withColumn("position", F.col("place") - F.col("first"))
    widest, count = trees.agg(F.max("size"), F.count("*")).first()
    tables = climb(rows, widest or 0, bits)

    # Where every tree has one leaf, the leaves are the subroots.
    subroots = materialize(with_position(tables[-1].select("tree", "digest"), [("tree", "asc")], "place"))
    upper = climb(subroots.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("position"),
                                  F.lit(count).alias("size"), "digest"), count, bits)
    root = upper[-1].select(F.col("tree").alias("of_tree"), F.col("position").alias("of_block"), F.lit("").alias("path"),
                            F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = descend(upper, root, bits).select((F.col("of_block") + 1).alias("place"), "path", "root")
    outer = materialize(subroots.join(above, "place").select(
        F.col("tree").alias("of_tree"), F.lit(0).cast("long").alias("of_block"), "path", F.col("digest").alias("subroot"), "root"))
    outer = descend(tables[1:], outer, bits) if len(tables) > 1 else outer

    def prove(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("position")
        rest, root = above["path"].iloc[0].split(), above["root"].iloc[0]
        paths = [[*steps, *rest] for steps in sibling_steps(own, bits)]
        folded = [fold(claimed, path) for claimed, path in zip(own["claimed"], paths, strict=True)]
        return pd.DataFrame({
            "doc_id": own["doc_id"], "leaf": own["digest"], "subroot": above["subroot"].iloc[0], "root": root,
            "proof_sha256": [digest("".join(step[1:] for step in path)) for path in paths],
            "folded_root": folded, "verified": [f == root for f in folded]})

    return (rows.select("tree", "position", "size", "doc_id", "digest", "claimed").groupBy("tree", block(bits))
            .cogroup(outer.groupBy("of_tree", "of_block")).applyInPandas(prove, PROOFS))
