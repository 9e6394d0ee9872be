"""Token counts of whole texts under a SentencePiece BPE model.

Huge documents are encoded as overlapping chunks with character offsets. Two neighbouring chunks are
spliced at a boundary that both of them have and that is proven stable: no vocabulary piece contains
the two characters around it, so no merge can ever cross it, whatever stands further left or right.
When an overlap holds no such boundary it is widened, at worst to the whole text, so the count is
always that of the whole text encoded at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linework.llm.batches import id_and_text, record_batch, text_slices

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
SPACE = "▁"


class ChunkedCounter:
    """Counts tokens; texts longer than ``chunk_chars`` are encoded in overlapping chunks."""

    def __init__(self, model: bytes, chunk_chars: int = 1 << 15, overlap_chars: int = 256):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.encoder = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        # Offsets and boundaries hold only where the model reads characters as they are, and only
        # BPE joins neighbours piece by piece.
        self.splits = (proto.trainer_spec.model_type == 2 and not rules.precompiled_charsmap
                       and not rules.remove_extra_whitespaces and rules.escape_whitespaces
                       and not proto.trainer_spec.treat_whitespace_as_suffix)
        self.joined = {pair for p in proto.pieces for pair in zip(p.piece, p.piece[1:])}
        self.chunk, self.overlap = chunk_chars, overlap_chars

    def count_all(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk or not self.splits else "" for t in texts]
        counts = [len(ids) for ids in self.encoder.encode(short, num_threads=1, return_type="numpy")]
        return [self.count_long(t) if t and not s else n for t, s, n in zip(texts, short, counts, strict=True)]

    def token_starts(self, text: str, start: int, end: int) -> list[int]:
        found = self.encoder.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return [start + begin for begin, _ in found]

    def common_boundary(self, text: str, left: list[int], right: list[int], after: int) -> int | None:
        """The last position past ``after`` where both encodings begin a token and no merge can cross."""
        for p in sorted(set(left).intersection(right), reverse=True):
            if p <= after:
                break
            if (text[p - 1].replace(" ", SPACE), text[p].replace(" ", SPACE)) not in self.joined:
                return p
        return None

    def count_long(self, text: str) -> int:
        """``left`` encodes the text from ``base`` to ``end``; tokens before ``done`` are counted."""
        total, base, done, end, overlap = 0, 0, 0, self.chunk, self.overlap
        left = self.token_starts(text, base, end)
        while end < len(text):
            more = end + max(self.chunk, end - done)
            start = max(base, end - overlap)
            right = self.token_starts(text, start, more)
            cut = self.common_boundary(text, left, right, max(start, done)) if start > base else None
            if cut is not None:
                total += bisect_left(left, cut) - bisect_left(left, done)
                base, done, end, left, overlap = start, cut, more, right, self.overlap
            elif start > base:
                overlap *= 2
            else:  # no stable boundary in the whole chunk: a longer chunk takes its place
                end, left = more, right
        return total + len(left) - bisect_left(left, done)


def count_tokens(docs: DataFrame, model: bytes, max_tokens: int = 4096, chunk_chars: int = 1 << 15,
                 overlap_chars: int = 256, text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit (> ``max_tokens``).

    ``model`` is the content of a SentencePiece model file. No begin, end or other special tokens are
    added; texts are never truncated. A null text counts as empty (0 bytes, 0 tokens); a null doc_id
    stays null; repeated rows are counted each; an empty table gives an empty result.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model, chunk_chars, overlap_chars)
        for part in text_slices(batches):
            texts = part.column("text")
            counts = counter.count_all(texts.to_pylist())
            yield record_batch(SCHEMA, [part.column("doc_id"), pc.binary_length(texts), counts,
                                        [n > max_tokens for n in counts]])

    return id_and_text(docs, text_column=text_column).mapInArrow(run, SCHEMA)
