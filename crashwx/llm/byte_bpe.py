"""Byte-level BPE encoding and decoding of whole documents with the tiktoken library.

The vocabulary is a local rank file (base64 token and rank on each line); the driver reads it once
and it travels with the tasks. Token ids are packed as little-endian unsigned 32-bit integers, the
form that training shards store.

Long texts are encoded in pieces, cut only where a match of the split pattern must end: between a
character that is not blank and a following space or line feed. Very long runs of blanks, which the
pattern engine cannot backtrack over, are handed to the merge step directly as the single match that
they are. So the ids are those of the whole text.

A null text counts as empty and has no tokens. Bytes that are not valid UTF-8 are read as the
replacement character. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwx.llm.text_arrays import small_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARACTERS = 1 << 16
_SAFE_CUT = re.compile(r"\S[ \n]")
#: Unicode's White_Space characters, as the pattern engine reads ``\s``.
_BLANK_RUN = re.compile("[\t-\r \x85\xa0  -     　]{1000,}")


@lru_cache(maxsize=2)
def encoding_of(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARACTERS) -> Iterator[tuple[str, bool]]:
    """Cut ``text`` at safe places into pieces of about ``size``; True marks one long blank match."""
    at = 0
    for run in [*_BLANK_RUN.finditer(text), None]:
        stop = run.start() if run else len(text)
        while stop - at > size and (cut := _SAFE_CUT.search(text, at + size, stop)):
            yield text[at:cut.start() + 1], False
            at = cut.start() + 1
        if stop > at:
            yield text[at:stop], False
        if run:
            # The last blank before a word belongs to the next match.
            at = run.end() - (run.end() < len(text))
            yield text[stop:at], True


def encode(encoding: tiktoken.Encoding, text: str, size: int = PIECE_CHARACTERS) -> np.ndarray:
    parts = [encoding._encode_single_piece(piece) if blank else encoding.encode_ordinary(piece)
             for piece, blank in pieces(text, size)]
    return np.concatenate([np.array(p, dtype="<u4") for p in parts]) if parts else np.zeros(0, "<u4")


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoding = encoding_of(ranks)
    for batch in batches:
        for part in small_slices(batch, "text"):
            ids = [encode(encoding, (text or b"").decode("utf-8", "replace"))
                   for text in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"id": part.column("id"), "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                                   "tokens": pa.array([x.tobytes() for x in ids], pa.binary())})


def _decode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoding = encoding_of(ranks)
    for batch in batches:
        for part in small_slices(batch, "tokens"):
            texts = [encoding.decode_bytes(np.frombuffer(x or b"", dtype="<u4").tolist())
                     for x in part.column("tokens").to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])


def _read(rank_file: str) -> bytes:
    with open(rank_file, "rb") as lines:
        return lines.read()


def _run(docs: DataFrame, id_column: str, text_column: str, schema: str,
         step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        step, f"id {id_type}, {schema}")


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Token ids of every document: ``id``, ``n_tokens`` and ``tokens`` (packed ids)."""
    ranks = _read(rank_file)
    return _run(docs, id_column, text_column, "n_tokens long, tokens binary",
                lambda batches: _encode_batches(batches, ranks))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids in ``tokens`` stand for."""
    ranks = _read(rank_file)
    id_type = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "n_tokens", "tokens").mapInArrow(
        lambda batches: _decode_batches(batches, ranks),
        f"id {id_type}, n_tokens long, tokens binary, decoded binary")


def encode_and_decode(docs: DataFrame, rank_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Both steps in one pass over the documents, to store ids together with a proof of them."""
    ranks = _read(rank_file)
    return _run(docs, id_column, text_column, "n_tokens long, tokens binary, decoded binary",
                lambda batches: _decode_batches(_encode_batches(batches, ranks), ranks))
