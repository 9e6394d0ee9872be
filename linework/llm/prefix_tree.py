"""The trie of conversation prefixes: what conversations share from their first turn on.

A prefix is known by a digest that is a sum over its turns, so running sums give the digests of all prefixes
and a very long conversation never lands in one task whole. Equal prefixes are one node. The trie is cut into
subtrees of bounded size. In each of them the distinct digests get slots by a minimal perfect hash, counts lie
in flat arrays by slot, and totals move to the parent's slot, deepest nodes first. The few nodes above the cut
are summed by joins that double their reach in every round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.lookup import join_broadcast_inner, join_left_outer, sized_broadcast
from linework.operators.order import with_position
from linework.session import materialize

#: Turns of one conversation whose digests are summed in one window.
TURNS_PER_BLOCK = 1024
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = "node string, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``depth``, the place of each turn from 1, and ``n_turns``.

    Turns are ordered by ``turn``, nulls first; equal ones by role and then by a digest of the text. A null
    role or text becomes empty. Rows without a conv_id are left out; a row stored twice is two turns.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    placed = with_position(rows, [(c, "asc") for c in ("conv_id", "turn", "role", "tie")], "place")
    firsts = materialize(placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count("*").alias("n_turns")))
    return join_broadcast_inner(placed, firsts, "conv_id").select(
        "conv_id", (F.col("place") - F.col("first") + 1).alias("depth"), "n_turns", "role", "text")


def node_id(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws(":", depth.cast("string"), *[s.cast("string") for s in sums]))


def prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, n_turns, node and parent (ids of the prefix with and without this turn), n_bytes."""
    said = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = turns.select("conv_id", "depth", "n_turns", F.octet_length("text").cast("long").alias("n_bytes"), said.alias("said"))
    # Two halves of 64 bits; decimals hold the sum of any number of them.
    rows = materialize(rows.select(
        "conv_id", "depth", "n_turns", "n_bytes", F.expr(f"(depth - 1) div {TURNS_PER_BLOCK}").alias("block"),
        F.xxhash64("depth", "said").cast("decimal(20,0)").alias("a"), F.xxhash64("said", "depth").cast("decimal(20,0)").alias("b")))
    zero = F.lit(0).cast("decimal(38,0)")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv_id", "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "conv_id", "block", F.sum("a").over(before).alias("earlier_a"), F.sum("b").over(before).alias("earlier_b"))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", F.sum("a").over(within).alias("sum_a"), F.sum("b").over(within).alias("sum_b"))
    summed = join_left_outer(summed, materialize(carried.where("block > 0")), ["conv_id", "block"]).select(
        "conv_id", "depth", "n_turns", "n_bytes", "a", "b",
        *[(F.col(f"sum_{h}") + F.coalesce(f"earlier_{h}", zero)).alias(f"sum_{h}") for h in "ab"])
    return summed.select(
        "conv_id", "depth", "n_turns", "n_bytes", node_id(F.col("depth"), F.col("sum_a"), F.col("sum_b")).alias("node"),
        F.when(F.col("depth") > 1, node_id(F.col("depth") - 1, F.col("sum_a") - F.col("a"), F.col("sum_b") - F.col("b")))
        .otherwise(F.lit("")).alias("parent"))


class Slots:
    """A minimal perfect hash: each of ``keys`` (16 bytes each, all different) has a slot of its own, from 0.

    On every level the keys that are alone in their cell take the next slots and the others move on. The key
    of each slot is kept, so keys that are not in the table are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, taken = np.empty_like(keys), [], 0
        left = keys
        while len(left):
            cells = self.cells(left, len(self.levels), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            placed = alone[cells]
            self.keys[self.levels[-1][cells[placed]]] = left[placed]
            taken += int(alone.sum())
            left = left[~placed]

    @staticmethod
    def cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ keys[:, 1]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where it is not in the table."""
        slots = np.full(len(keys), -1)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[self.cells(keys[open_], level, len(table))]
        wrong = slots >= 0
        wrong[wrong] = (self.keys[slots[wrong]] != keys[wrong]).any(axis=1)
        slots[wrong] = -1
        return slots


def keys_of(ids: pd.Series) -> np.ndarray:
    """Node ids (32 hexadecimal digits, or empty for none) as rows of two numbers."""
    return np.frombuffer(bytes.fromhex("".join(i or "0" * 32 for i in ids)), ">u8").astype(np.uint64).reshape(-1, 2)


def sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Rows of ``NODES`` for whole subtrees; parents outside are those that ``parent_conv_id`` already names."""
    keys = keys_of(nodes["node"])
    table = Slots(keys)
    slot, parent = table.find(keys), table.find(keys_of(nodes["parent"]))
    n = len(nodes)
    up, convs, depth, ids = (np.empty(n, np.int64) for _ in range(4))
    up[slot], convs[slot], depth[slot], ids[slot] = parent, nodes["n_convs"], nodes["depth"], nodes["conv_id"]
    saved = np.empty(n, np.int64)
    saved[slot] = (nodes["n_convs"] - 1) * nodes["n_bytes"]
    inside = up >= 0
    children = np.bincount(up[inside], minlength=n)
    leaves = (children == 0).astype(np.int64)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[inside[level]]
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])
    above = pd.Series(np.where(inside, ids[up], 0)[slot], nodes.index, "Int64")
    return pd.DataFrame({
        "node": nodes["node"], "conv_id": nodes["conv_id"], "depth": nodes["depth"],
        "parent_conv_id": above.where(inside[slot], nodes["parent_conv_id"].astype("Int64")), "n_convs": nodes["n_convs"],
        "n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot]})


def sum_upper(upper: DataFrame, below: DataFrame) -> DataFrame:
    """Rows of ``NODES`` for the nodes above all subtrees; ``below`` has the totals of the subtrees by parent.

    Every round adds the totals of the nodes that a node reaches and doubles the reach.
    """
    own = join_left_outer(upper, below, "node").select(
        "node", "parent", F.coalesce("leaves", F.lit(0)).alias("leaves"),
        (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    sums = materialize(own)
    while not sums.where("parent is not null").isEmpty():
        moved = sums.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = sums.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        sums = materialize(sums.join(moved, "node", "left").join(further, "parent", "left").select(
            "node", F.col("next").alias("parent"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    children = upper.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("own_children"))
    return upper.join(sums.drop("parent"), "node").join(children, "node", "left").join(below.select("node", "children"), "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs",
        (F.coalesce("own_children", F.lit(0)) + F.coalesce("children", F.lit(0))).alias("n_children"),
        # A conversation without turns may be all there is.
        F.greatest("leaves", F.lit(1)).alias("n_leaves"), F.col("saved").alias("saved_tokens"))


def ends_digest(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of the ids of ``ends`` (node, conv_id) in order, joined by commas.

    The ids of a node are joined in short stretches first and then stream through its digest, so that a node
    where very many conversations end needs little memory.
    """
    stretches = ends.groupBy("node", F.expr("conv_id div 1000").alias("stretch")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done],
                                             pa.schema({"node": pa.string(), "ends_sha256": pa.string()}))
        if state:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    return (stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
            .mapInArrow(run, "node string, ends_sha256 string"))


def prefix_tree(turns: DataFrame, silent: DataFrame | None = None, subtree: int = 50_000) -> DataFrame:
    """One row per distinct conversation prefix, the empty one (depth 0) included.

    ``turns`` is numbered as by ``number_turns``; ``silent`` (conv_id) names conversations without any turn.
    Columns: conv_id, the smallest id of the conversations that start so; depth, the number of turns;
    parent_conv_id, the conv_id of the prefix one turn shorter (null for the empty one); n_convs; n_children, how
    many ways it goes on; n_leaves, the complete branches below; saved_tokens, the UTF-8 bytes of text that need not be
    stored or processed again below and at this prefix because conversations share them; ends_sha256, the digest
    of the ids of the conversations that end here. Subtrees that may have more than ``subtree`` nodes are split.
    No conversations give no rows.
    """
    rows = materialize(prefixes(turns))
    ids = rows.where("depth = 1").select("conv_id", "n_turns")
    if silent is not None:
        ids = ids.unionByName(silent.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_turns")))
    root = node_id(F.lit(0), F.lit(0))
    ids = materialize(ids)
    start = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("n_turns").alias("below"))
    start = start.where("n_convs > 0").select(root.alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
                                              F.lit(0).cast("long").alias("n_bytes"), "conv_id", "n_convs", "below")
    parent = F.when(F.col("depth") == 1, root).otherwise(F.col("parent")).alias("parent")
    nodes = rows.select("node", parent, "depth", "n_bytes", "conv_id", "n_turns").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("n_bytes").alias("n_bytes"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("n_turns") - F.col("depth")).alias("below"))
    nodes = materialize(nodes.unionByName(start))

    # ``below`` bounds the nodes under a node and only shrinks on the way down. The root always counts as large.
    large = (F.col("below") >= subtree) | (F.col("depth") == 0)
    upper = materialize(nodes.where(large))
    named = sized_broadcast(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    upper = upper.join(named, "parent", "left")
    lower = nodes.where(~large).join(named, "parent", "left")
    # The first prefix of a conversation that is not large is the top of the subtree that holds all longer ones.
    small = rows.join(sized_broadcast(upper.select("node")), "node", "left_anti")
    tops = small.groupBy("conv_id").agg(F.min_by("node", "depth").alias("top"))
    summed = materialize(lower.join(tops, "conv_id").select(
        "top", "node", "parent", "depth", "n_bytes", "conv_id", "n_convs", "parent_conv_id")
        .groupBy("top").applyInPandas(lambda own: sum_subtrees(own), NODES))
    below = summed.join(lower.where("parent_conv_id is not null").select("node", "parent"), "node").groupBy(
        F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.count("*").alias("children"))
    everything = summed.unionByName(sum_upper(upper, materialize(below)))

    ends = rows.where("depth = n_turns").select("node", "conv_id").unionByName(
        ids.where("n_turns = 0").select(root.alias("node"), "conv_id"))
    return everything.join(ends_digest(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
