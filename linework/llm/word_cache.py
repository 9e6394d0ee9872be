"""Encodes texts by their distinct space-separated words, each encoded once and then looked up.

BPE vocabularies never merge across the places where their split pattern cuts, so the ids of a text
are the ids of its words in order. A slice of texts is cut at spaces, its distinct words are encoded
from parts that a bounded memory keeps between slices, and numpy lays the ids out per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Entries kept between slices; beyond it the memory starts anew, which costs time, never results.
REMEMBERED = 500_000


class Memory:
    """Ids by part of a word. ``encode`` gives the ids of each part as little-endian unsigned 32-bit bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.known = encode, {}

    def learn(self, parts: Iterable[str]) -> dict[str, bytes]:
        """The memory, in which all of ``parts`` can then be found."""
        missing = [p for p in dict.fromkeys(parts) if p not in self.known]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known = {}
            missing = list(dict.fromkeys(parts))
        self.known.update(zip(missing, self.encode(missing), strict=True))
        return self.known


class WordIds:
    """``encode(words)`` gives for each distinct word its ids as little-endian unsigned 32-bit bytes, or
    None where the word's ids depend on its neighbours; ``encode_text(text)`` gives those of a whole text.
    Words after a space reach ``encode`` with it when ``keep_space`` is true."""

    def __init__(self, encode: Callable[[list[str]], list[bytes | None]],
                 encode_text: Callable[[str], bytes], keep_space: bool):
        self.encode, self.encode_text, self.space = encode, encode_text, " " if keep_space else ""

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (no nulls) one text after another, and the offsets of each text."""
        words = pc.split_pattern(texts, " ")
        firsts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        flat = words.flatten().dictionary_encode()
        index = flat.indices.to_numpy().copy()
        distinct = [self.space + w for w in flat.dictionary.to_pylist()]
        if self.space:  # the first word of a text has no space before it
            index[firsts] = len(distinct) + np.arange(len(texts))
            distinct += [distinct[i][1:] for i in flat.indices.to_numpy()[firsts]]
        coded = self.encode(distinct)
        unclear = np.fromiter((c is None for c in coded), bool, len(coded))
        sizes = np.fromiter((len(c or b"") // 4 for c in coded), np.int64, len(coded))
        pool = np.frombuffer(b"".join(c or b"" for c in coded), "<u4")
        counts = sizes[index]
        ends = np.cumsum(counts)
        starts = (np.cumsum(sizes) - sizes)[index] - (ends - counts)
        out = pool[np.repeat(starts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.append(firsts, len(index))]
        redo = np.flatnonzero(np.add.reduceat(unclear[index], firsts)) if unclear.any() else []
        if len(redo):
            whole = [out[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
            for i in redo:
                whole[i] = np.frombuffer(self.encode_text(texts[int(i)].as_py()), "<u4")
            out = np.concatenate(whole)
            bounds = np.concatenate([[0], np.cumsum([len(w) for w in whole])])
        return out, bounds
