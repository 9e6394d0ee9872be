"""Token operators against the public tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linework.llm import byte_bpe, packing, token_counts
from linework.llm.jobs import tokenizer_file

TEXTS = ["", None, " ", "plain words, and more", "a  b\n\n c\t", "ÄÖ İ? é!! 漢字 12x", "it's <s> </s> <|endoftext|>",
         "word " * 3000, "nospaces" * 900, "same", "same"]
SCHEMA = "doc_id long, text string, length long, label string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(None if i == 9 else i, t, 7, "x") for i, t in enumerate(TEXTS)], SCHEMA)


def by_text(df):
    """Rows in the order of TEXTS; the row without an id is the tenth."""
    return sorted(df.collect(), key=lambda r: 9 if r["doc_id"] is None else r["doc_id"])


def test_chunked_counts_equal_whole_texts(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    rows = by_text(token_counts.count_tokens(docs, model, max_tokens=100, chunk_chars=200, overlap_chars=8))
    encoder = token_counts.ChunkedCounter(model).encoder
    assert [r["n_tokens"] for r in rows] == [len(encoder.encode(t or "")) for t in TEXTS]
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in TEXTS]
    assert [r["over_limit"] for r in rows] == [r["n_tokens"] > 100 for r in rows]


def test_byte_bpe_equals_library_and_decodes_to_the_text(docs):
    import tiktoken

    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.read_ranks(content))
    for row, text in zip(by_text(byte_bpe.encode_and_decode(docs, content)), TEXTS, strict=True):
        ids = library.encode_ordinary(text or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_merges_of_a_word_without_end():
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    letters = np.random.default_rng(6).choice(list(b"aeinorst"), 300_000).astype("u1").tobytes()
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    assert byte_bpe.fold_merges(letters, ranks) == library.encode_ordinary(letters.decode())


def test_pieces_hold_every_id_once_and_fill_sequences(docs):
    from tokenizers import Tokenizer

    model = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, model, size=256).collect()
    library = Tokenizer.from_str(model.decode())
    expected = Counter()
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 256):
            piece = ids[start:start + 256]
            expected[None if i == 9 else i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == expected
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256 and sorted(filled) == list(range(len(filled)))


def test_words_are_encoded_once_and_remembered_within_bounds(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 40_000)
    tokenizer = packing.WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    encoded, encode = [], tokenizer.letters.encode
    tokenizer.letters.encode = lambda words: encoded.append(len(words)) or encode(words)
    letters = np.random.default_rng(4).choice(list("aeinorstüÉ"), (6, 1000, 7))  # made-up words
    for k, words in enumerate(["".join(w) for w in part] for part in letters):
        texts = pa.array([" ".join(words), "", "\n".join(w.upper() + "!?" for w in words), "it's 12 " + words[0]])
        ids, bounds = tokenizer.ids(texts)
        library = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == library
        assert len(encoded) == k + 1 and encoded[-1] <= 1000 and tokenizer.letters.known.nbytes <= 40_000


@pytest.mark.parametrize("histogram", [{}, {2048: 3}, {5: 1000}, {1500: 10, 548: 3, 3: 100}, {i: i % 7 + 1 for i in range(1, 2049)}])
def test_patterns_use_each_length_as_often_as_it_occurs(histogram):
    used = Counter()
    for count, pattern in packing.pack_lengths(histogram, 2048):
        assert sum(k * n for k, n in pattern.items()) <= 2048
        for length, copies in pattern.items():
            used[length] += count * copies
    assert used == Counter(histogram)


def test_empty_table(docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert byte_bpe.encode_and_decode(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
