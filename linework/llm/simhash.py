"""Near duplicates by SimHash fingerprints and the number of bits in which they differ.

Fingerprints within the radius agree on at least two of (radius + 2) blocks of bits, so each pair of
blocks sends possible neighbours to one bucket. Inside buckets the fingerprints are stored as bit planes:
plane p holds bit p of all of them. Many distances are then counted at once with carry-save counters over
the planes, and a block of comparisons is abandoned as soon as every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import id_and_text, record_batch, text_slices
from linework.llm.components import components
from linework.session import materialize

BITS = 64
#: Fingerprints compared with each other in one task; larger buckets are compared block by block.
BLOCK = 1 << 16
SHINGLE_SEED = 42
LINKS = "a long, b long, bucket long, part long"


def fingerprint(text: str, words_per_shingle: int) -> int:
    """Bit p is set when more than half of the shingles' XXH64 have it; repeated shingles count again."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    ones, shingles = np.zeros(BITS, np.int64), max(1, len(words) - words_per_shingle + 1)
    for start in range(0, shingles, 1 << 14):
        hashes = np.array([xxh64_intdigest(b" ".join(words[i:i + words_per_shingle]), SHINGLE_SEED)
                           for i in range(start, min(shingles, start + (1 << 14)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int, text_column: str = "text") -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of each row; no words give zero."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [fingerprint(t, words_per_shingle) for t in part.column("text").to_pylist()]
            yield record_batch("doc_id long, fingerprint long",
                               [part.column("doc_id"), np.array(found, np.uint64).view(np.int64)])

    return id_and_text(docs, text_column=text_column).mapInArrow(run, "doc_id long, fingerprint long")


class BitPlanes:
    """Bit planes of an array of fingerprints, kept for each of the eight bit phases of a byte, so that
    shifting the array against itself is a matter of byte offsets."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
        self.phases = [np.packbits(bits[:, phase:], axis=1, bitorder="little") for phase in range(8)]

    def within(self, shift: int, lanes: int, radius: int) -> np.ndarray:
        """The positions i < ``lanes`` whose fingerprint differs from that at i + shift in at most
        ``radius`` bits."""
        width = -(-lanes // 8)
        here, there = self.phases[0], self.phases[shift % 8][:, shift // 8:]
        counters = [np.zeros(width, np.uint8) for _ in range((radius + 1).bit_length())]
        over = np.zeros(width, np.uint8)
        if lanes % 8:
            over[-1] = 256 - (1 << lanes % 8)  # lanes that fill the last byte
        for p in range(BITS):
            carry = here[p, :width] ^ there[p, :width]
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over |= carry
            if p % 8 == 7:
                if p > radius:
                    over |= self.exceeds(counters, radius)
                if over.min() == 255:
                    return np.empty(0, np.int64)
        return np.flatnonzero(np.unpackbits(~over, count=lanes, bitorder="little"))

    @staticmethod
    def exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
        """Lanes whose binary counter is greater than ``radius``."""
        more, equal = np.zeros_like(counters[0]), np.full_like(counters[0], 255)
        for k in range(len(counters) - 1, -1, -1):
            if radius >> k & 1:
                equal &= counters[k]
            else:
                more |= equal & counters[k]
                equal &= ~counters[k]
        return more


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i] for all i; a group bears its smallest label."""
    while (differ := labels[a] != labels[b]).any():
        a, b = a[differ], b[differ]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (parent != (up := parent[parent])).any():
            parent = up
        labels = parent[labels]
    return labels


def links_within(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that lie within ``radius`` of each other, each
    group by links to one of its members. ``buckets`` is sorted."""
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
    sizes = np.diff(np.append(starts, len(buckets)))
    order = np.argsort(-np.repeat(sizes, sizes), kind="stable")  # the largest buckets first
    buckets, prints = buckets[order], prints[order]
    sizes = np.sort(sizes)[::-1]
    planes, labels = BitPlanes(prints), np.arange(len(prints))
    for shift in range(1, sizes[0]):
        lanes = int(sizes[sizes > shift].sum()) - shift  # only buckets that are long enough
        near = planes.within(shift, lanes, radius)
        near = near[buckets[near] == buckets[near + shift]]
        labels = join_labels(labels, near, near + shift)
    member = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[member], prints[labels[member]]


def link_sorted(radius: int, limit: int, divide: bool = True):
    """A mapInArrow function over rows (bucket, fingerprint, part) sorted by bucket and part. Buckets of
    more than ``limit`` rows are passed on in numbered blocks of at most ``limit`` rows instead of being
    compared; without ``divide`` they are an error."""

    def output(a, b, bucket=None, part=None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return record_batch(LINKS, [a, b, none if bucket is None else bucket, none if part is None else part])

    def pass_on(bucket: int, prints: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
        if not divide:
            raise ValueError(f"bucket {bucket} has more than {limit} fingerprints to compare at once")
        for start in range(0, len(prints), limit):
            part = prints[start:start + limit]
            yield output(part, part, np.full(len(part), bucket), np.full(len(part), blocks + start // limit))

    def finish(keys: np.ndarray, prints: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
        """Whole buckets, but for the ``blocks`` of the first one that were passed on before."""
        if not len(keys):
            return
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        sizes = np.diff(np.append(starts, len(keys)))
        large = sizes > limit
        large[0] |= blocks > 0
        for i in np.flatnonzero(large):
            yield from pass_on(keys[starts[i], 0], prints[starts[i]:starts[i] + sizes[i]], 0 if i else blocks)
        several = np.repeat((sizes > 1) & ~large, sizes)
        if several.any():
            numbers = np.repeat(np.arange(len(sizes)), sizes)[several]
            yield output(*links_within(numbers, prints[several], radius))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty((0, 2), np.int64), np.empty(0, np.int64)
        blocks = 0
        for batch in batches:
            keys = np.concatenate([keys, np.stack([batch.column(c).to_numpy() for c in ("bucket", "part")], 1)])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
            while len(prints) > limit:
                ahead = np.flatnonzero((keys != keys[-1]).any(axis=1))
                end = int(ahead[-1]) + 1 if len(ahead) else 0  # where the last, perhaps unfinished bucket begins
                if end:
                    yield from finish(keys[:end], prints[:end], blocks)
                    blocks = 0
                else:
                    end = limit
                    yield from pass_on(keys[0, 0], prints[:end], blocks)
                    blocks += 1
                keys, prints = keys[end:], prints[end:]
        yield from finish(keys, prints, blocks)

    return run


def near_links(prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """``prints`` (fingerprint, distinct) to links (a, b) that connect whatever lies within ``radius``."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    buckets = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))))
                        for n, (x, y) in enumerate(combinations(masks, 2))])
    dealt = (prints.select(F.explode(buckets).alias("bucket"), "fingerprint", F.lit(0).cast("long").alias("part"))
             .repartition("bucket").sortWithinPartitions("bucket"))
    found = materialize(dealt.mapInArrow(link_sorted(radius, block), LINKS))
    links = found.where("bucket is null").select("a", "b")
    large = found.where("bucket is not null").select("bucket", F.col("a").alias("fingerprint"), "part")
    if large.isEmpty():
        return links
    # Buckets beyond one block: each pair of its blocks is compared by itself.
    counts = large.groupBy("bucket").agg(F.max("part").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    pairs = large.join(counts, "bucket").select("bucket", "fingerprint", "part", "last", other.alias("other")).select(
        "bucket", "fingerprint",
        (F.least("part", "other") * (F.col("last") + 1) + F.greatest("part", "other")).alias("part"))
    again = (pairs.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
             .mapInArrow(link_sorted(radius, 2 * block, divide=False), LINKS))
    return links.union(materialize(again).select("a", "b"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4, block: int = BLOCK,
                    text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 lowercase hex digits), component_id.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; component_id is the
    smallest doc_id reachable over links, the document's own included. Texts without words (null, empty,
    white space) have fingerprint zero and are linked like any other. Equal fingerprints are compared
    once, so large groups of copies cost nothing. A null doc_id takes part but never names a component
    that has another id.
    """
    rows = materialize(fingerprints(docs, words_per_shingle, text_column))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_links(distinct.select("fingerprint"), radius, block)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    rooted = materialize(distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
