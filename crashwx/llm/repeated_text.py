"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays.

A suffix array of the whole corpus does not fit one machine, so the text is first cut into pieces
that can be sorted apart without losing a match:

1. Every window of ``min_bytes`` bytes picks its anchor, the 64-byte string inside it with the
   smallest hash. Equal windows pick equal anchors, so repeats can only meet under one anchor. The
   neighbouring windows with one anchor form a *stretch* of text. An anchor with a single stretch
   needs no further work, unless it stands in it more than once, as in a word said over and over.
2. Equal stretches are merged and counted; the text of one of them is fetched for each.
3. The stretches of an anchor are sorted in one suffix array. A stack scan over the common-prefix
   lengths of neighbouring suffixes visits the tree of common prefixes; a node whose occurrences
   are preceded by different bytes is a maximal repeat, reported with all its occurrences. Only
   suffixes that can start a maximal repeat enter the array.
4. An anchor with very many different surroundings is not sorted in one task: its windows are
   counted by hash over the whole cluster, which finds the same repeated bytes.

Lengths and positions are bytes of the UTF-8 text. Matches never cross documents. Null and short
texts have no repeats; rows with a null id are kept as they are. :func:`drop_repeats` takes ids of any
type and treats rows that share one as documents of their own; :func:`repeat_groups` reports places by id,
so there ids are whole numbers and unique. Further columns are carried along untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashwx.llm.row_keys import number_rows, unused_name
from crashwx.llm.text_arrays import small_slices, span_hashes, text_bytes
from crashwx.operators.sizing import stage

ANCHOR_BYTES = 64
#: Different stretches of one anchor that a single task may sort.
MAX_STRETCHES = 5_000
#: Text that a task hashes at once. The arrays made for it take up to a hundred times as much memory.
SLICE_BYTES = 1 << 18
#: Bytes of suffixes that a task copies at once to sort them; those that begin alike stay together.
SORT_BYTES = 1 << 22
_STRETCH = "id long, first long, windows int, anchor long, again boolean, stretch long"
_REPEAT = "anchor long, stretch long, start int, length int, repeat long"


def _stretches(data: np.ndarray, offsets: np.ndarray, min_bytes: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first window, number of windows and anchor hash of every stretch.

    The last array tells whether the anchor stands at more than one place of the stretch. Only then
    can the stretch hold equal windows.
    """
    width = min(ANCHOR_BYTES, (min_bytes + 1) // 2)
    span = min_bytes - width + 1
    starts = np.arange(max(0, len(data) - width + 1))
    hashes = span_hashes(data, starts, starts + width)
    found = []
    for doc in np.flatnonzero(np.diff(offsets) >= min_bytes):
        own = hashes[offsets[doc]:offsets[doc + 1] - width + 1]
        # Sliding minimum over ``span`` hashes: block-wise minima from both sides.
        blocks = np.concatenate((own, np.full(-len(own) % span, 2**64 - 1, np.uint64))).reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(behind[:len(own) - span + 1], ahead[span - 1:len(own)])
        changes = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1], [True])))
        # Periodic text can keep one anchor for long: no stretch has more than ``min_bytes`` windows.
        first = np.concatenate([np.arange(a, b, min_bytes) for a, b in zip(changes[:-1], changes[1:])])
        windows = np.diff(np.append(first, len(lowest)))
        again = np.array([np.count_nonzero(own[a:b] == own_anchor) > 1 for a, b, own_anchor in zip(
            first, first + windows + span - 1, lowest[first])])
        found.append((np.full(len(first), doc), first, windows, lowest[first], again))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.bool_))
    return tuple(np.concatenate(part) for part in zip(*found))


def _find_stretches(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            doc, first, windows, anchor, again = _stretches(data, offsets, min_bytes)
            begin = offsets[doc] + first
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(doc)),
                "first": pa.array(first, pa.int64()), "windows": pa.array(windows, pa.int32()),
                "anchor": pa.array(anchor.view(np.int64)), "again": pa.array(again),
                "stretch": pa.array(span_hashes(data, begin, begin + windows + min_bytes - 1).view(np.int64))})


def _runs(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Neighbouring groups in runs of about ``size`` (one group at least), as (first, one past the last)."""
    cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, bounds[-1], size)), len(bounds) - 1))
    return zip(cuts[:-1].tolist(), cuts[1:].tolist())


def _hashes(text: np.ndarray, bounds: np.ndarray, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the spans that begin at ``at`` (ascending), a few stretches at a time to save memory."""
    ends, hashes = at + length, np.empty(len(at), dtype=np.uint64)
    for first, last in _runs(bounds, SLICE_BYTES):
        begin, end = bounds[first], bounds[last]
        own = slice(*np.searchsorted(at, (begin, end)))
        hashes[own] = span_hashes(text[begin:end], at[own] - begin, ends[own] - begin)
    return hashes


def _repeat_starts(text: np.ndarray, bounds: np.ndarray, copies: np.ndarray, min_bytes: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``text``, stretch numbers and window numbers of suffixes that can begin a maximal repeat.

    These are the windows that occur more than once, preceded by different bytes or by nothing. Equal
    windows have one number and stand together.
    """
    windows = np.diff(bounds) - min_bytes + 1
    owner = np.repeat(np.arange(len(windows), dtype=np.int32), windows)
    at = np.arange(len(owner)) + np.repeat(bounds[:-1] - np.cumsum(windows) + windows, windows)
    hashes = _hashes(text, bounds, at, min_bytes)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    before = np.where(at > bounds[owner], text[at - 1].astype(np.int16), np.int16(-1))[order]
    lowest = np.minimum.reduceat(before, heads)
    diverse = (lowest < 0) | (lowest != np.maximum.reduceat(before, heads))
    repeated = np.add.reduceat(copies[owner[order]], heads) > 1
    sizes = np.diff(np.append(heads, len(order)))
    chosen = order[np.repeat(repeated & diverse, sizes)]
    return at[chosen], owner[chosen], np.repeat(np.flatnonzero(repeated & diverse), sizes[repeated & diverse])


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(suffixes: list[bytes], before: list[int | None], copies: list[int],
                    min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of a sorted suffix array, as (length, first suffix, one past the last).

    ``before`` holds the byte before each suffix, None where a stretch begins. One pass over the
    common-prefix lengths keeps the open nodes of the prefix tree on a stack: each with its length,
    its first suffix, and the byte before all its occurrences or None if they differ. A closing node
    with None cannot be extended to the left, and by its length not to the right.
    """
    total = np.concatenate(([0], np.cumsum(copies)))
    stack: list[list] = []
    for i in range(len(suffixes) + 1):
        shared = common_prefix(suffixes[i - 1], suffixes[i]) if 0 < i < len(suffixes) else -1
        while stack and stack[-1][0] > shared:
            length, first, left = stack.pop()
            if left is None and length >= min_bytes and total[i] - total[first] > 1:
                yield length, first, i
            if stack and stack[-1][0] >= shared:
                if stack[-1][2] != left:
                    stack[-1][2] = None
            elif shared >= 0:
                stack.append([shared, first, left])
        if i < len(suffixes):
            stack.append([len(suffixes[i]), i, before[i]])


def _repeats(rows: pa.Table, min_bytes: int) -> pa.RecordBatch:
    """The longest maximal repeat that starts at each place of the given stretches.

    All occurrences of a repeat begin with the same window. So the suffixes of each window are sorted by
    themselves, and the window's number stands for its bytes.
    """
    text, bounds = text_bytes(rows.column("piece").combine_chunks())
    copies = rows.column("copies").to_numpy()
    at, owner, window = _repeat_starts(text, bounds, copies, min_bytes)
    raw = text.tobytes()
    heads = np.append(np.flatnonzero(np.diff(window, prepend=-1)), len(window))
    # A bytes object takes some 50 bytes besides its content.
    taken = np.concatenate(([0], np.cumsum(bounds[owner + 1] - at - min_bytes + 50)))
    longest = np.zeros(len(at), dtype=np.int32)
    for first_window, last_window in _runs(taken[heads], SORT_BYTES):
        run = slice(heads[first_window], heads[last_window])
        pieces = [w.to_bytes(8, "big") + raw[a + min_bytes:b] for w, a, b in zip(
            window[run].tolist(), at[run].tolist(), bounds[owner[run] + 1].tolist())]
        order = np.array(sorted(range(len(pieces)), key=pieces.__getitem__))
        places = order + run.start
        before = [raw[a - 1] if a > b else None for a, b in zip(at[places].tolist(), bounds[owner[places]].tolist())]
        found = np.zeros(len(order), dtype=np.int32)
        for length, first, end in maximal_repeats([pieces[i] for i in order], before, copies[owner[places]].tolist(), 8):
            np.maximum(found[first:end], length - 8 + min_bytes, out=found[first:end])
        longest[places] = found
    kept = np.flatnonzero(longest)
    kept = kept[np.argsort(at[kept])]
    at, owner, longest = at[kept], owner[kept], longest[kept]
    return pa.record_batch({
        "anchor": rows.column("anchor").combine_chunks().take(pa.array(owner)),
        "stretch": rows.column("stretch").combine_chunks().take(pa.array(owner)),
        "start": pa.array(at - bounds[owner], pa.int32()), "length": pa.array(longest),
        "repeat": pa.array(_hashes(text, bounds, at, longest).view(np.int64))})


def _sort_suffixes(batches: Iterator[pa.RecordBatch], min_bytes: int, max_bytes: int = SLICE_BYTES
                   ) -> Iterator[pa.RecordBatch]:
    """Sort stretches in runs of whole anchors (the rows arrive ordered by anchor)."""
    waiting, size = [], 0
    for batch in batches:
        for part in small_slices(batch, "piece", max_bytes):
            if size > max_bytes:
                # Everything before the last anchor seen is complete.
                rows = pa.Table.from_batches(waiting)
                anchors = rows.column("anchor").to_numpy()
                done = int(np.searchsorted(anchors, anchors[-1]))
                if done:
                    yield _repeats(rows.slice(0, done), min_bytes)
                waiting = rows.slice(done).combine_chunks().to_batches()
                size = sum(x.nbytes for x in waiting)
            waiting.append(part)
            size += part.nbytes
    if waiting:
        yield _repeats(pa.Table.from_batches(waiting), min_bytes)


def _cut_stretches(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every wanted stretch: rows (anchor, stretch, copies, piece)."""
    for batch in batches:
        for part in small_slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            wanted = part.column("wanted")
            owner = pc.list_parent_indices(wanted).to_numpy(zero_copy_only=False)
            rows = wanted.flatten()
            begin = offsets[owner] + rows.field("first").to_numpy(zero_copy_only=False)
            end = begin + rows.field("windows").to_numpy(zero_copy_only=False) + min_bytes - 1
            raw = data.tobytes()
            yield pa.record_batch({
                "anchor": rows.field("anchor"), "stretch": rows.field("stretch"), "copies": rows.field("copies"),
                "piece": pa.array([raw[a:b] for a, b in zip(begin, end)], pa.binary())})


def _hash_windows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Every window of every stretch with its hash: rows (anchor, stretch, copies, start, repeat)."""
    for batch in batches:
        for part in small_slices(batch, "piece", SLICE_BYTES):
            text, bounds = text_bytes(part.column("piece"))
            windows = np.diff(bounds) - min_bytes + 1
            owner = np.repeat(np.arange(len(windows)), windows)
            start = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = bounds[owner] + start
            yield pa.record_batch({
                **{c: part.column(c).take(pa.array(owner)) for c in ("anchor", "stretch", "copies")},
                "start": pa.array(start, pa.int32()),
                "repeat": pa.array(span_hashes(text, at, at + min_bytes).view(np.int64))})


def repeat_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_bytes: int = 400, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """All occurrences of maximal repeats of ``min_bytes`` or more: (repeat, length, id, start).

    Rows with equal ``repeat`` are occurrences of one string. A place where several repeats start
    is listed with the longest; a repeat that spans several anchors is listed in overlapping parts.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("id IS NOT NULL")
    found = stage(texts.filter(F.octet_length("text") >= min_bytes).mapInArrow(
        lambda batches: _find_stretches(batches, min_bytes), _STRETCH), "stretches")
    often = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
             .filter("n > 1 OR again").select("anchor"))
    found = stage(found.drop("again").join(often, "anchor"), "repeated-stretches")
    distinct = stage(found.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "first", "windows")).alias("one")), "distinct-stretches")
    wanted = (distinct.select("one.id", F.struct("one.first", "one.windows", "anchor", "stretch", "copies").alias("row"))
              .groupBy("id").agg(F.collect_list("row").alias("wanted")))
    pieces = stage(texts.join(wanted, "id").select("text", "wanted").mapInArrow(
        lambda batches: _cut_stretches(batches, min_bytes),
        "anchor long, stretch long, copies long, piece binary"), "stretch-texts")
    crowded = stage(distinct.groupBy("anchor").agg(F.count("*").alias("n"))
                    .filter(F.col("n") > max_stretches).select("anchor"), "crowded-anchors")
    repeats = (pieces.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(lambda batches: _sort_suffixes(batches, min_bytes), _REPEAT))
    if crowded.take(1):
        windows = stage(pieces.join(crowded, "anchor").mapInArrow(
            lambda batches: _hash_windows(batches, min_bytes),
            "anchor long, stretch long, copies long, start int, repeat long"), "crowded-windows")
        twice = windows.groupBy("repeat").agg(F.sum("copies").alias("n")).filter("n > 1").select("repeat")
        repeats = repeats.union(windows.join(twice, "repeat").select(
            "anchor", "stretch", "start", F.lit(min_bytes).alias("length"), "repeat"))
    return (found.join(stage(repeats, "repeats"), ["anchor", "stretch"])
            .select("repeat", "length", "id", (F.col("first") + F.col("start")).alias("start")))


def repeated_spans(groups: DataFrame) -> DataFrame:
    """Merge overlapping and touching occurrences: (id, spans), spans as sorted [start, stop) pairs."""
    earlier = Window.partitionBy("id").orderBy("start", "stop")
    reach = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (groups.groupBy("id", "start").agg(F.max(F.col("start") + F.col("length")).alias("stop"))
            .withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("opens").over(earlier))
            .groupBy("id", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))


def without_spans(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside ``spans`` (null or sorted, apart from each other), as binary."""
    data = text.cast("binary")
    gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.substring(
        data, F.when(i == 0, 1).otherwise(F.get(spans, i - 1)["stop"] + 1).cast("int"),
        (F.coalesce(F.get(spans, i)["start"], F.octet_length(text).cast("long"))
         - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"])).cast("int")).cast("string"))
    return F.when(spans.isNull(), data).otherwise(F.array_join(gaps, "").cast("binary"))


def readable_rest(text: Column, spans: Column) -> Column:
    """The text outside ``spans``, as a string. A character that a cut runs through goes with it."""
    kept = without_spans(text, spans).cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    return F.when(spans.isNull(), text).otherwise(whole)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 min_bytes: int = 400) -> DataFrame:
    """``docs`` with every repeated string cut out of the texts; rows and columns stay as they are.

    All occurrences go. The rows are numbered once, in a stored copy, so that a row only ever loses its own
    repeats, whatever ids the others have.
    """
    row, cuts = unused_name("row", docs), unused_name("cuts", docs)
    numbered = number_rows(docs, row)
    with_id = numbered.filter(F.col(id_column).isNotNull())
    spans = repeated_spans(repeat_groups(with_id, row, text_column, min_bytes)).select(
        F.col("id").alias(row), F.col("spans").alias(cuts))
    rest = readable_rest(F.col(text_column), F.col(cuts))
    return numbered.join(spans, row, "left").withColumn(text_column, rest).select(*docs.columns)
