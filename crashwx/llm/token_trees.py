"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves at places where a token must end. A segment tree holds the leaves'
token counts and their sums. An edit encodes only the leaves it touches, and neighbours where the
place between them is no longer one where a token must end, and then updates the sums above them.

Positions are characters. A null text counts as empty. Edits apply to the text as it was, in order of
their start; a part that an earlier edit has replaced already is left out, and positions outside the
text are moved to its ends. Edits of unknown documents are ignored; edits with a null id, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwx.llm.byte_bpe import encode, encoding_of, pieces
from crashwx.llm.text_arrays import small_slices

LEAF_CHARACTERS = 1024


@dataclass
class TokenTree:
    """``sums[1]`` counts the document; node i has children 2i and 2i + 1; leaves fill the last half."""

    widths: list[int]
    sums: list[int]

    @property
    def total(self) -> int:
        return self.sums[1]

    def set_leaf(self, leaf: int, width: int, tokens: int) -> None:
        self.widths[leaf] = width
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2


def build(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARACTERS) -> TokenTree:
    parts = [part for part, _ in pieces(text, leaf)] or [""]
    half = 1 << (len(parts) - 1).bit_length()
    counts = [len(encode(encoding, part)) for part in parts]
    sums = [0] * half + counts + [0] * (half - len(counts))
    for node in range(half - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return TokenTree([len(part) for part in parts], sums)


def _edited(text: str, start: int, stop: int, edits: list[tuple[int, int, str]]) -> str:
    """``text[start:stop]`` after the edits inside it."""
    parts, at = [], start
    for first, last, new in edits:
        parts += [text[at:first], new]
        at = last
    return "".join([*parts, text[at:stop]])


def apply_edits(encoding: tiktoken.Encoding, tree: TokenTree, text: str,
                edits: list[tuple[int, int, str]]) -> int:
    """Bring ``tree`` up to date; returns how many characters were encoded."""
    clean, end = [], 0
    for start, stop, new in sorted(edits, key=lambda e: e[:2]):
        start = min(max(start, end), len(text))
        end = min(max(stop, start), len(text))
        clean.append((start, end, new))
    starts = [0]
    for width in tree.widths:
        starts.append(starts[-1] + width)
    leaves = len(tree.widths)
    touched = [any(a < starts[i + 1] and b > starts[i] or starts[i] <= a < starts[i + 1] or (a == len(text) and i == leaves - 1)
                   for a, b, _ in clean) for i in range(leaves)]

    def can_cut(left: str, right: str) -> bool:
        return not left[-1:].isspace() and bool(left) and right[:1] in (" ", "\n")

    while True:
        runs, i = [], 0
        while i < leaves:
            j = i
            while j < leaves and touched[j]:
                j += 1
            if j > i:
                inside = [e for e in clean if starts[i] <= e[0] and e[1] <= starts[j] and (e[0] < starts[j] or j == leaves)]
                runs.append((i, j, _edited(text, starts[i], starts[j], inside)))
            i = max(j, i + 1)
        grown = False
        for i, j, new in runs:
            if i and not can_cut(text[:starts[i]][-1:], new):
                touched[i - 1] = grown = True
            if j < leaves and not can_cut(new, text[starts[j]:starts[j] + 1]):
                touched[j] = grown = True
        if not grown:
            break
    for i, j, new in runs:
        tree.set_leaf(i, len(new), len(encode(encoding, new)))
        for leaf in range(i + 1, j):
            tree.set_leaf(leaf, 0, 0)
    return sum(len(new) for _, _, new in runs)


def _count(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoding = encoding_of(ranks)
    for batch in batches:
        for part in small_slices(batch, "text"):
            before, after, encoded, trees = [], [], [], []
            for text, edits in zip(part.column("text").to_pylist(), part.column("edits").to_pylist()):
                tree = build(encoding, text or "")
                before.append(tree.total)
                encoded.append(apply_edits(encoding, tree, text or "", [
                    (e["start"], e["stop"], e["replacement"] or "") for e in edits or []]))
                after.append(tree.total)
                trees.append(tree.sums)
            yield pa.record_batch({"id": part.column("id"), "n_tokens_before": pa.array(before, pa.int64()),
                                   "n_tokens": pa.array(after, pa.int64()), "encoded_again": pa.array(encoded, pa.int64()),
                                   "tree": pa.array(trees, pa.list_(pa.int32()))})


def count_after_edits(docs: DataFrame, edits: DataFrame, rank_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Token counts of all ``docs`` before and after ``edits`` (id, start, stop, replacement).

    Returns ``id``, ``n_tokens_before``, ``n_tokens``, ``encoded_again`` (characters) and ``tree``.
    """
    with open(rank_file, "rb") as lines:
        ranks = lines.read()
    own = (edits.filter(F.col(id_column).isNotNull() & F.col("start").isNotNull() & F.col("stop").isNotNull())
           .groupBy(F.col(id_column).alias("id")).agg(F.collect_list(F.struct("start", "stop", "replacement")).alias("edits")))
    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(own, "id", "left")
            .mapInArrow(lambda batches: _count(batches, ranks),
                        f"id {id_type}, n_tokens_before long, n_tokens long, encoded_again long, tree array<int>"))
