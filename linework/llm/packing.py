"""Packs the token ids of documents into sequences of a fixed length with little padding.

Each document is cut into full sequences and a rest. The number of pieces of each length is a small
histogram, whatever the size of the corpus; shortest-pack-first works on it alone, longest length
first, and gives packing patterns with counts. Pieces then find their place by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.batches import id_and_text, record_batch, text_slices
from linework.session import materialize

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "task long, rank_in_task long")


#: Letters followed by ASCII marks. All letters are ones that normalising only lower-cases: it joins none of
#: them with its neighbours and makes none into several characters.
MARKED_WORD = (r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-\x{12f}\x{131}-\x{148}\x{14a}-\x{17e}]+)"
               r"(?P<marks>[!-/:-@\[-`{-~]*)$")
#: Bytes of words remembered between slices; beyond it the memory starts anew, which costs time, never results.
REMEMBERED_BYTES = 16 << 20


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` with these starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class PartIds:
    """Ids by part of a word, held in arrays. ``encode`` gives the ids of all parts in a row and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.sizes = pa.array([], pa.string()), np.empty(0, "<u4"), np.empty(0, np.int64)

    def look_up(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each part start in ``ids``, and how many they are."""
        distinct = parts.unique()
        missing = distinct.filter(pc.is_null(pc.index_in(distinct, self.known)))
        if self.known.nbytes + missing.nbytes > REMEMBERED_BYTES:
            self.forget()
            missing = distinct
        if len(missing):
            ids, sizes = self.encode(missing.to_pylist())
            self.known = pa.concat_arrays([self.known, missing])
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        place = pc.index_in(parts, self.known).to_numpy()
        return (np.cumsum(self.sizes) - self.sizes)[place], self.sizes[place]


class WordTokenizer:
    """Ids of a tokenizer that never joins text across white space, by its distinct words."""

    def __init__(self, model: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same merges for many words at once that need no normalising. The last id of each word is marked.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Sequence([Split(" ", "removed"), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.letters, self.others = PartIds(self.encode_letters), PartIds(self.encode_others)

    def encode_letters(self, words: list[str], together: int = 1000) -> tuple[np.ndarray, np.ndarray]:
        found = [np.empty(0, "<u4")]
        for k in range(0, len(words), together):
            text = " ".join(words[k:k + together])
            found.append(np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate(found)
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def encode_others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (no nulls) one text after another, and the offsets of each text.

        Letters are told from the marks behind them and lower-cased, as the tokenizer does, so that both are
        remembered more often; other words go through the whole tokenizer.
        """
        # All white space is alike to the tokenizer; split at line ends too, words repeat more often.
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        flat = words.flatten().dictionary_encode()
        split = pc.extract_regex(flat.dictionary, MARKED_WORD)
        plain = split.is_valid()
        starts, sizes = np.zeros((2, len(split), 2), np.int64)
        at = plain.to_numpy(zero_copy_only=False)
        starts[at, 0], sizes[at, 0] = self.letters.look_up(pc.utf8_lower(pc.struct_field(split, "letters").filter(plain)))
        others = pc.if_else(plain, pc.struct_field(split, "marks"), flat.dictionary)
        starts[:, 1], sizes[:, 1] = self.others.look_up(others)
        starts[:, 1] += len(self.letters.ids)
        pool = gather(np.append(self.letters.ids, self.others.ids), starts.ravel(), sizes.ravel())
        sizes = sizes.sum(axis=1)
        index = flat.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[index]))
        offsets = words.offsets.to_numpy()
        return gather(pool, (np.cumsum(sizes) - sizes)[index], sizes[index]), ends[offsets - offsets[0]]


def cut_documents(docs: DataFrame, model: bytes, size: int, end_id: int) -> DataFrame:
    """The pieces of each document: full ones of ``size`` ids, then the rest with the end id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, ranks = WordTokenizer(model), TaskContext.get().partitionId(), Counter()
        for part in text_slices(batches):
            ids, bounds = tokenizer.ids(part.column("text"))
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds, bounds[1:], strict=False):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for start in range(0, len(own), size):
                    piece = own[start:start + size]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(own), task,
                                 ranks[len(piece)]))
                    ranks[len(piece)] += 1
            yield record_batch(PIECES, [list(c) for c in zip(*rows, strict=True)])

    return docs.mapInArrow(run, PIECES)


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, Counter]]:
    """Packing patterns as (number of sequences, lengths in each) for pieces counted by length.

    Lengths are placed longest first into the open patterns whose free room they fill best; a pattern
    with more sequences than needed is split in two, and what fits nowhere opens a new pattern.
    """
    open_by_room: dict[int, list[tuple[int, Counter]]] = {size: []}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        room = length
        while left:
            while room <= size and not open_by_room.get(room):
                room += 1
            if room > size:
                each = size // length  # nothing has room: new sequences, filled with this length
                full, rest = divmod(left, each)
                for count, copies in ((full, each), (1, rest)):
                    if count and copies:
                        open_by_room.setdefault(size - copies * length, []).append((count, Counter({length: copies})))
                break
            count, pattern = open_by_room[room].pop()
            copies = min(room // length, -(-left // count))
            used = min(count, left // copies)
            if used < count:
                open_by_room[room].append((count - used, pattern))
            open_by_room.setdefault(room - copies * length, []).append((used, pattern + Counter({length: copies})))
            left -= used * copies
    return [p for patterns in open_by_room.values() for p in patterns]


def placements(patterns: list[tuple[int, Counter]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and pattern: the ranks it takes, the first sequence, the offset, its copies."""
    rows, taken, sequence = [], Counter(), 0
    for count, pattern in patterns:
        offset = 0
        for length in sorted(pattern, reverse=True):
            copies = pattern[length]
            first = taken[length]
            taken[length] += count * copies
            rows.append((length, first, taken[length], sequence, offset, copies))
            offset += length * copies
        sequence += count
    return rows


def pack_documents(docs: DataFrame, model: bytes, size: int = 2048, end_id: int = 1,
                   text_column: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``model`` is the content of a tokenizers JSON file. Every id of every document, its ``end_id``
    included, lies in exactly one piece; pieces fill a sequence from offset 0 without gaps. A null or
    empty text is its end id alone; rows repeated in ``docs`` are packed each; an empty table gives no
    pieces.
    """
    pieces = materialize(cut_documents(id_and_text(docs, text_column=text_column), model, size, end_id))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = materialize(per_task.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    # At most one row per length, so never more than ``size``.
    histogram = {r["length"]: r["n"] for r in first.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # Bounded by the lengths and patterns, not by the documents.
    places = docs.sparkSession.createDataFrame(
        placements(pack_lengths(histogram, size)),
        "length long, from_rank long, to_rank long, first_sequence long, first_offset long, copies long")
    rank = F.col("rank_in_task") + F.col("first")
    place = rank - F.col("from_rank")
    return (
        pieces.join(first.drop("n"), ["length", "task"])
        .join(F.broadcast(places), (pieces["length"] == places["length"]) & (rank >= F.col("from_rank"))
              & (rank < F.col("to_rank")))
        .select("doc_id", "start", pieces["length"], "ids_crc32", "doc_tokens",
                (F.col("first_sequence") + F.floor(place / F.col("copies"))).cast("long").alias("sequence_id"),
                (F.col("first_offset") + place % F.col("copies") * pieces["length"]).cast("long").alias("offset"))
    )
