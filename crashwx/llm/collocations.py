"""Collocations: phrases whose words occur together far more often than apart.

Counting every phrase of a large corpus needs one counter for each distinct run of words, and most of
them occur once. The counters are therefore kept in counting quotient filters:

1. Texts become blocks of word codes, each with its own list of words. Words that are frequent enough to
   stand in a frequent phrase get a dense number for each language.
2. The numbers of a phrase are packed side by side, and the packed value is permuted by an invertible
   mixing network. Its first half is the *quotient*, its second half the *remainder*; both are kept whole,
   so a counter always belongs to exactly one phrase and the phrase can be read back from it.
3. A filter is sorted by quotient and remainder, and stores quotients as gaps. The mixing spreads
   phrases evenly, so ranges of quotients are shards of even size whatever the words are. The sorted filters
   of a shard are merged by adding the counters of equal entries.

A text is lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line ends, and pieces into words at
blanks and tabs; phrases never cross pieces. Null and blank texts have no words, rows with a null language
share the language ``und``, repeated rows count each time, further columns are ignored, and an empty table
has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashwx.llm.text_arrays import lower_ascii, mix, small_slices, text_bytes
from crashwx.operators.sizing import stage

BLOCK_BYTES = 1 << 23
#: Entries that the merged filters of one shard hold at most, about.
SHARD_ENTRIES = 4_000_000
#: Groups that the words of a language are numbered in.
NUMBERING_GROUPS = 4096
#: Groups that the phrases of a language are ranked in before the overall ranking.
RANKING_GROUPS = 256
_ROUNDS = 4
_MIN_HALF_BITS = 20
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest one needs, led by that width."""
    width = np.min_scalar_type(int(values.max()) if len(values) else 0).itemsize
    return bytes([width]) + values.astype(f"u{width}").tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{data[0]}", offset=1).astype(np.uint64)


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as codes: 0 begins a piece, k + 1 is word k of the block's list."""
    for batch in batches:
        for part in small_slices(batch, "text", BLOCK_BYTES):
            for language in pc.unique(part.column("language")):
                texts = part.filter(pc.equal(part.column("language"), language)).column("text")
                data, offsets = text_bytes(texts)
                data = lower_ascii(data)
                breaks = _BREAKS[data]
                inside = ~breaks & (data != 32) & (data != 9)
                edge = np.zeros(len(data) + 1, dtype=bool)
                edge[offsets] = True
                before, after = np.concatenate(([False], inside)), np.concatenate((inside, [False]))
                starts = np.flatnonzero(after & (~before | edge))
                if not len(starts):
                    continue
                ends = np.flatnonzero(before & (~after | edge))
                words = pa.StringArray.from_buffers(
                    len(starts), pa.py_buffer(np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)),
                    pa.py_buffer(data[inside])).dictionary_encode()
                codes = words.indices.to_numpy().astype(np.int64)
                pieces = np.cumsum(np.concatenate((edge[:1], edge[1:] | breaks)))[starts]
                opens = np.concatenate(([True], pieces[1:] != pieces[:-1]))
                sequence = np.zeros(len(codes) + opens.sum(), dtype=np.int64)
                sequence[np.arange(len(codes)) + np.cumsum(opens)] = codes + 1
                yield pa.record_batch({
                    "language": pa.array([language.as_py()]),
                    "words": pa.array([words.dictionary], pa.list_(pa.string())),
                    "counts": pa.array([np.bincount(codes)], pa.list_(pa.int64())),
                    "codes": pa.array([pack(sequence)], pa.binary())})


def permute(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Mix pairs of ``bits``-bit halves one to one."""
    for k in range(_ROUNDS):
        high, low = low, high ^ (mix(low + np.uint64(k << 56)) >> np.uint64(64 - bits))
    return high, low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``permute``."""
    for k in reversed(range(_ROUNDS)):
        high, low = low ^ (mix(high + np.uint64(k << 56)) >> np.uint64(64 - bits)), high
    return high, low


def pack_words(first: np.ndarray, second: np.ndarray, third: np.ndarray, width: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of three words (0: no word), side by side in two halves that share the second one."""
    shared = np.uint64((width + 1) // 2)
    rest = np.uint64(width) - shared
    return ((first << rest) | (second >> shared),
            third | ((second & ((np.uint64(1) << shared) - np.uint64(1))) << np.uint64(width)))


def unpack_words(high: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Undo ``pack_words``."""
    shared = np.uint64((width + 1) // 2)
    rest = np.uint64(width) - shared
    return (high >> rest,
            ((high & ((np.uint64(1) << rest) - np.uint64(1))) << shared) | (low >> np.uint64(width)),
            low & ((np.uint64(1) << np.uint64(width)) - np.uint64(1)))


def half_bits(width: int) -> int:
    return max(width + (width + 1) // 2, _MIN_HALF_BITS)


def summed(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries sorted by quotient and remainder, equal ones added up."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    first = np.flatnonzero(np.concatenate(
        ([True], (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1]))))
    return quotients[first], remainders[first], np.add.reduceat(counts[order], first)


def _filters(batches: Iterator[pa.RecordBatch], width: int, shard_bits: int) -> Iterator[pa.RecordBatch]:
    """The phrases of each block, counted in one sorted filter for every shard that has some."""
    bits = half_bits(width)
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            known = row.column("known").flatten()
            numbers = np.zeros(row.column("n_words")[0].as_py() + 1, dtype=np.uint64)
            numbers[known.field("place").to_numpy() + 1] = known.field("number").to_numpy().astype(np.uint64)
            words = np.concatenate((numbers[unpack(row.column("codes")[0].as_py()).astype(np.int64)],
                                    np.zeros(2, dtype=np.uint64)))
            # Breaks and words too rare for any frequent phrase are both 0.
            pairs = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0))
            triples = pairs[words[pairs + 2] > 0]
            if not len(pairs):
                continue
            starts = np.concatenate((pairs, triples))
            thirds = words[starts + 2]
            thirds[:len(pairs)] = 0
            high, low, counts = summed(*permute(*pack_words(words[starts], words[starts + 1], thirds, width), bits),
                                       np.ones(len(starts), dtype=np.int64))
            shards = (high >> np.uint64(bits - shard_bits)).astype(np.int64)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]))
            spans = list(zip(cuts[:-1], cuts[1:]))
            yield pa.record_batch({
                "language": pa.array([row.column("language")[0].as_py()] * len(spans), pa.string()),
                "shard": pa.array(shards[cuts[:-1]]),
                "quotients": pa.array([pack(np.diff(high[a:b], prepend=np.uint64(0))) for a, b in spans]),
                "remainders": pa.array([pack(low[a:b]) for a, b in spans]),
                "counts": pa.array([pack(counts[a:b]) for a, b in spans])})


def _merged(shard: pa.Table, width: int, min_count: int) -> pa.Table:
    """The frequent phrases of one shard, from all its filters."""
    columns = {name: [unpack(data) for data in shard.column(name).to_pylist()]
               for name in ("quotients", "remainders", "counts")}
    high, low, counts = summed(np.concatenate([np.cumsum(gaps, dtype=np.uint64) for gaps in columns["quotients"]]),
                               np.concatenate(columns["remainders"]),
                               np.concatenate(columns["counts"]).astype(np.int64))
    often = counts >= min_count
    first, second, third = unpack_words(*restore(high[often], low[often], half_bits(width)), width)
    return pa.table({"language": pa.array([shard.column("language")[0].as_py()] * int(often.sum()), pa.string()),
                     "first": first.astype(np.int64), "second": second.astype(np.int64),
                     "third": third.astype(np.int64), "a": counts[often]})


def _numbered(words: DataFrame) -> DataFrame:
    """Number the words of each language from 1 without gaps, in groups that are counted apart."""
    grouped = stage(words.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(NUMBERING_GROUPS))), "words")
    before = Window.partitionBy("language").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy("language", "part").agg(F.count("*").alias("size"))
               .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size"))
    place = F.row_number().over(Window.partitionBy("language", "part").orderBy("word"))
    return stage(grouped.withColumn("place", place).join(offsets, ["language", "part"])
                 .select("language", "word", "n", (F.col("offset") + F.col("place")).alias("number")), "vocabulary")


def phrase_counts(docs: DataFrame, text_column: str = "text", language_column: str = "lang", min_count: int = 10
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count all phrases of two and three words, keeping those found ``min_count`` times or more.

    Returns three tables: phrases (``language``, the numbers ``first``, ``second`` and ``third`` of their words,
    0 for no third one, and their count ``a``), the vocabulary (``language``, ``word``, ``number`` and count
    ``n``), and the number ``n`` of all words of each language.
    """
    texts = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("language"),
                        F.col(text_column).alias("text"))
    blocks = stage(texts.mapInArrow(_word_blocks, "language string, words array<string>, counts array<long>, "
                                                  "codes binary").withColumn("block", F.monotonically_increasing_id()),
                   "word-blocks")
    listed = (blocks.select("block", "language", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
              .select("block", "language", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n")))
    words = listed.groupBy("language", "word").agg(F.sum("n").alias("n"))
    vocabulary = _numbered(words.filter(F.col("n") >= min_count))
    totals = (blocks.select("language", F.aggregate("counts", F.lit(0).cast("long"), lambda n, k: n + k).alias("n"))
              .groupBy("language").agg(F.sum("n").alias("n")))
    size = totals.agg(F.sum("n")).first()[0] or 0
    width = int(vocabulary.agg(F.max("number")).first()[0] or 1).bit_length()
    shard_bits = min(int(2 * size // SHARD_ENTRIES).bit_length(), _MIN_HALF_BITS)
    known = (listed.join(vocabulary.drop("n"), ["language", "word"]).groupBy("block")
             .agg(F.collect_list(F.struct("place", "number")).alias("known")))
    coded = blocks.select("block", "language", "codes", F.size("words").alias("n_words")).join(known, "block")
    filters = coded.mapInArrow(lambda batches: _filters(batches, width, shard_bits),
                               "language string, shard long, quotients binary, remainders binary, counts binary")
    phrases = filters.groupBy("language", "shard").applyInArrow(
        lambda shard: _merged(shard, width, min_count), "language string, first long, second long, third long, a long")
    return stage(phrases, "phrases"), vocabulary, totals


def _cut(k: int, a: Column, left: Column, right: Column) -> Column:
    """The score of cutting a phrase after ``k`` words; products may take more than 64 bits."""
    a, left, right = (count.cast("decimal(38,0)") for count in (a, left, right))
    return F.struct(F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right).alias("score"),
                    F.lit(k).alias("k"), left.cast("long").alias("l"), right.cast("long").alias("r"))


def collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", min_count: int = 10,
                 absorbed_percent: int = 50) -> DataFrame:
    """Score every frequent phrase of two or three words of each language by how its parts attract each other.

    With ``a`` occurrences of a phrase, and ``l`` and ``r`` of its two parts after a cut, the score is
    1,000,000 a² / (l r), rounded down; the lowest-scoring cut counts, the first one of equal ones. A pair is left
    out where one longer phrase around it makes up ``absorbed_percent`` of its occurrences or more. Returns
    ``language``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    phrases, vocabulary, totals = phrase_counts(docs, text_column, language_column, min_count)
    pairs, triples = phrases.filter("third = 0").drop("third"), phrases.filter("third != 0")

    def word(name: str) -> DataFrame:
        return vocabulary.select("language", F.col("number").alias(name), F.col("word").alias(f"{name}_word"),
                                 F.col("n").alias(f"{name}_n"))

    around = (triples.select("language", "first", "second", "a")
              .union(triples.select("language", "second", "third", "a"))
              .groupBy("language", "first", "second").agg(F.max("a").alias("longest")))
    two = (pairs.join(around, ["language", "first", "second"], "left")
           .filter(~F.coalesce(100 * F.col("longest") >= absorbed_percent * F.col("a"), F.lit(False)))
           .join(word("first"), ["language", "first"]).join(word("second"), ["language", "second"])
           .select("language", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a",
                   _cut(1, F.col("a"), F.col("first_n"), F.col("second_n")).alias("cut")))
    three = (triples.join(pairs.withColumnRenamed("a", "head"), ["language", "first", "second"])
             .join(pairs.select("language", F.col("first").alias("second"), F.col("second").alias("third"),
                                F.col("a").alias("tail")), ["language", "second", "third"])
             .join(word("first"), ["language", "first"]).join(word("second"), ["language", "second"])
             .join(word("third"), ["language", "third"])
             .select("language", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
                     F.least(_cut(1, F.col("a"), F.col("first_n"), F.col("tail")),
                             _cut(2, F.col("a"), F.col("head"), F.col("third_n"))).alias("cut")))
    return (two.union(three).join(totals, "language")
            .select("language", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", min_count: int = 10,
                     per_language: int = 2000) -> DataFrame:
    """The ``per_language`` best phrases of each language with their ``rank``; ties go to the more frequent
    phrase, then to the one first in byte order."""
    best = [F.desc("score"), F.desc("a"), "phrase"]
    scored = collocations(docs, text_column, language_column, min_count)
    # Ranked in groups first, so that no task sorts all phrases of a language.
    group = Window.partitionBy("language", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))).orderBy(*best)
    leading = scored.withColumn("place", F.row_number().over(group)).filter(F.col("place") <= per_language)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*best)).cast("long"))
    return (ranked.filter(F.col("rank") <= per_language)
            .select("language", "rank", "phrase", "a", "l", "r", "n", "score"))
