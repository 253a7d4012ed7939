"""Language identification by averaged subword embeddings and a linear softmax.

Subwords are the three- and four-byte windows of a text, A-Z lower-cased and other ASCII characters
than letters read as blanks, hashed into a fixed number of buckets. A document is the mean of its
subwords' vectors; one linear layer and a softmax give the language. Both are trained together by
stochastic gradient descent in numpy, on a bounded sample: about ``per_language`` documents of
each language, each with ``SUBWORDS`` subwords spread evenly over its whole text. A fifth of the
sample is held back to set the softmax temperature, so that scores are honest probabilities, and the
score below which a prediction is rejected as too uncertain.

Prediction reads every byte of every text. The two layers are linear, so they are multiplied once and
a subword costs one table row. A text that is null or has no letter gets ``und`` and score 0, as does
every text if nothing could be learned. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.llm.text_arrays import lower_ascii, small_slices, text_bytes

BUCKETS = 1 << 16
DIMENSIONS = 16
SUBWORDS = 512
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: The score that a bucket adds to each language.
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    min_score: float


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three- and the four-byte window that begin at each byte (three bytes at least)."""
    data = lower_ascii(data)
    letters = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint32)
    three = letters[:-2] | (letters[1:-1] << 8) | (letters[2:] << 16)
    four = three[:-1] | (letters[3:] << 24)
    return ((three * np.uint32(2654435761)) >> np.uint32(16), (four * np.uint32(2246822519)) >> np.uint32(16))


def _sample_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            rows = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                three, four = subwords(data[a:b])
                at = np.linspace(0, len(four) - 1, SUBWORDS // 2).astype(np.int64)
                rows.append(np.concatenate((three[at], four[at])).astype(np.int32))
            yield pa.record_batch({"language": part.column("language"), "subwords": pa.array(rows, pa.list_(pa.int32()))})


def _train(inputs: np.ndarray, goal: np.ndarray, classes: int, epochs: int = 12, rate: float = 0.5,
           batch: int = 32, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, classes)), np.zeros(classes)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = draw.permutation(len(inputs))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            mean = vectors[inputs[own]].mean(axis=1)
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(own)), goal[own]] -= 1
            back = step * (error @ weights.T)
            weights -= step * mean.T @ error / len(own) * 8
            bias -= step * error.mean(axis=0)
            np.subtract.at(vectors, inputs[own], back[:, None, :] / np.sqrt(inputs.shape[1]))
    return vectors, weights, bias


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
          per_language: int = 600, precision: float = 0.99) -> LanguageModel | None:
    """Learn every language that labels a row of ``docs``."""
    labelled = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
                           ).filter((F.octet_length("text") >= 4) & F.col("language").isNotNull())
    sizes = labelled.groupBy("language").count()
    draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < 1e6 * per_language / F.col("count")
    rows = (labelled.join(F.broadcast(sizes), "language").filter(draw).select("language", "text")
            .mapInArrow(_sample_subwords, "language string, subwords array<int>").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["language"], r["subwords"]))
    languages = sorted({r["language"] for r in rows})
    inputs = np.array([r["subwords"] for r in rows], dtype=np.int64)
    goal = np.array([languages.index(r["language"]) for r in rows])
    # The first row of each language always trains, so that none is only held back.
    held = (np.arange(len(rows)) % 5 == 4) & (np.diff(goal, prepend=-1) == 0)
    vectors, weights, bias = _train(inputs[~held], goal[~held], len(languages))
    table = vectors @ weights
    check = held if held.any() else ~held
    scores, truth = table[inputs[check]].mean(axis=1) + bias, goal[check]
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(
        _softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean())
    sure = _softmax(scores / temperature)
    right, best = sure.argmax(axis=1) == truth, sure.max(axis=1)
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision)
    return LanguageModel(languages, table.astype(np.float32), bias, float(temperature),
                         float(best[order[good[-1]]]) if len(good) else 1.0)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, dtype=object)
    for batch in batches:
        for part in small_slices(batch, "text", 1 << 20):
            data, offsets = text_bytes(part.column("text"))
            scores = np.tile(model.bias, (part.num_rows, 1))
            for size, buckets in zip((3, 4), subwords(data) if len(data) > 3 else ()):
                counts = np.maximum(np.diff(offsets) - size + 1, 0)
                own = np.flatnonzero(counts)
                # Windows that run into the next text are summed apart, in every second place.
                edges = np.stack((offsets[own], offsets[own] + counts[own]), axis=1).ravel()
                edges = edges[:-1] if len(edges) and edges[-1] >= len(buckets) else edges
                if len(own):
                    sums = np.add.reduceat(model.table[buckets], edges, axis=0, dtype=np.float64)[::2]
                    scores[own] += sums / counts[own, None] / 2
            sure = _softmax(scores / model.temperature)
            yield pa.record_batch({"id": part.column("id"), "language": pa.array(names[sure.argmax(axis=1)], pa.string()),
                                   "score": pa.array(sure.max(axis=1)), "letters": part.column("letters")})


def predict(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every document: ``id``, ``language``, ``score`` and ``accepted``."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def known(value: Column, otherwise: Column) -> Column:
        return F.when(F.col("letters"), value).otherwise(otherwise)

    if model is None:
        return texts.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return (texts.mapInArrow(lambda batches: _predict(batches, model), f"id {id_type}, language string, score double, letters boolean")
            .select("id", known(F.col("language"), F.lit(UNKNOWN)).alias("language"), known(F.col("score"), F.lit(0.0)).alias("score"),
                    (F.col("letters") & (F.col("score") >= model.min_score)).alias("accepted")))
