"""Byte-level BPE encoding by a table of merge ranks, and decoding back to bytes.

Each match of the split pattern is encoded by itself: its bytes are folded by always joining the
neighbours whose joined bytes have the lowest rank. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linework.llm.batches import id_and_text, record_batch, text_slices
from linework.llm.word_cache import Memory, WordIds

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by piece from a rank file: one base64 piece and its rank per line."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())}


def fold_merges(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one split match: join the lowest-ranked neighbours (leftmost first) until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # For the part that starts at a byte: where it ends, and where the part before it starts. 0: no part starts there.
    end, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if middle in (0, size) or end[middle] != stop:
            continue  # one of the two was joined with another part since
        end[start], end[middle], before[stop] = stop, 0, start
        for first, last in ((before[start], stop), (start, end[stop] if stop < size else 0)):
            if first >= 0 and (joined := piece[first:last]) in ranks:
                heappush(pairs, (ranks[joined], first, last))
    return [ranks[piece[i:stop]] for i, stop in enumerate(end) if stop]


class ByteEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.memory = Memory(self.encode_parts)
        self.words = WordIds(self.encode_words, self.encode_text, keep_space=True)

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        return [np.array(fold_merges(p.encode(), self.ranks), "<u4").tobytes() for p in parts]

    def encode_text(self, text: str) -> bytes:
        return b"".join(self.encode_parts(self.pattern.findall(text)))

    def encode_words(self, words: list[str]) -> list[bytes | None]:
        """None for words that end in white space or are nothing but a space: a run of white space
        splits by what follows it, so such texts are encoded whole."""
        unclear = [not w.strip() and w or w[-1:].isspace() or w[:1] == " " and w[1:2].isspace() for w in words]
        split = [[] if u else self.pattern.findall(w) for w, u in zip(words, unclear, strict=True)]
        known = self.memory.learn([part for parts in split for part in parts])
        return [None if u else b"".join([known[p] for p in parts]) for parts, u in zip(split, unclear, strict=True)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def encode_and_decode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN,
                      text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the bytes decoded from the ids), both lowercase hex.

    ``ranks`` is the content of a rank file. No special tokens are used; their strings are ordinary
    text. A null or empty text has no ids; a null doc_id stays null; repeated rows are encoded each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(read_ranks(ranks), pattern)
        for part in text_slices(batches):
            ids, bounds = encoder.words.ids(part.column("text"))
            spans = [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
            yield record_batch(SCHEMA, [part.column("doc_id"), np.diff(bounds),
                                        [hashlib.sha256(s.astype("<u4").tobytes()).hexdigest() for s in spans],
                                        [hashlib.sha256(encoder.decode(s)).hexdigest() for s in spans]])

    return id_and_text(docs, text_column=text_column).mapInArrow(run, SCHEMA)
