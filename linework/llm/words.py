"""Words of many texts at once as numpy arrays: where they lie, their hashes and those of their prefixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

FNV_PRIME, FNV_START = np.uint64(0x100000001B3), np.uint64(0xCBF29CE484222325)
#: Which bytes belong to words: anything but ASCII white space, or only letters (all of UTF-8's).
PRINTED = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words:
    """Words of a string array without nulls. ``data`` holds the bytes, ``starts`` and ``sizes`` the
    words, and ``firsts`` the number of the first word of each text and, last, of all words."""

    def __init__(self, texts: pa.Array, members: np.ndarray, lower: bool):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        self.data = LOWER[data] if lower else data
        inside = np.append(members[data], False)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets] |= inside[offsets]  # a word never runs on into the next text
        ends[:-1] &= ~inside[1:]
        last = offsets[offsets > 0] - 1
        ends[last] |= inside[last]
        self.starts = np.flatnonzero(begins)
        self.sizes = np.flatnonzero(ends) + 1 - self.starts
        self.firsts = np.searchsorted(self.starts, offsets)

    def prefix_hashes(self, lengths: list[int], longest: int = 32) -> list[np.ndarray]:
        """For each given length the hash of the first so many bytes (of all, where a word is shorter),
        then the hash of the word itself, by its first ``longest`` bytes and its size."""
        value = np.full(len(self.starts), FNV_START)
        out, order = [], np.argsort(-self.sizes, kind="stable")
        ascending = -self.sizes[order]
        for k in range(longest):
            longer = order[:np.searchsorted(ascending, -k, side="left")]
            if not len(longer):
                break
            value[longer] = (value[longer] ^ self.data[self.starts[longer] + k]) * FNV_PRIME
            if k + 1 in lengths:
                out.append(value.copy())
        out += [value.copy() for _ in range(len(lengths) - len(out))]
        return [*out, (value ^ self.sizes.astype(np.uint64)) * FNV_PRIME]

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def mixed(values: np.ndarray) -> np.ndarray:
    """The hashes with their high bits spread over the low ones."""
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)
