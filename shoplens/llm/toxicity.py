"""Toxicity of documents, from sparse weights of words and word sequences.

A text is the set of its words, word stems, pairs of neighbouring words and pairs with one
word between them, all hashed to 64 bits. A logistic regression learns a weight for each by
FTRL-proximal: every weight has a learning rate of its own, and an L1 penalty leaves most of
them at zero. What remains is a short list of hashes and weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import fold_of, per_text, written
from shoplens.llm.words import in_pieces, mix, text_bytes, word_hashes, word_starts

#: Documents to learn from, per label at most.
LEARNED = 3000
#: A feature needs so many of these documents to get a weight; at most so many features get one.
LEAST_DOCUMENTS, MOST_FEATURES = 5, 1 << 20
#: Learning rate and its smoothing, L1 and L2 penalties, and passes over the documents.
RATE, SMOOTHING, L1, L2, PASSES = 1.0, 1.0, 5.0, 0.01, 10
#: Bytes of a word that make its stem.
STEM = 5
#: Score from which a text counts as toxic.
TOXIC_FROM = 0.7

#: Every ASCII character other than letters and digits parts words.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_KIND = np.random.default_rng(20240511).integers(1, 2**63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of all texts, repeats included, and the text of each."""
    chars, at = text_bytes(pc.utf8_lower(texts))
    chars = _PLAIN[chars]
    words, first = word_hashes(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(at), pa.py_buffer(chars)]))
    of = np.repeat(np.arange(len(texts)), np.diff(first))
    starts, _ = word_starts(chars, at)
    stem, inside, end = np.zeros(len(words), np.uint64), np.ones(len(words), bool), at[1:][of]
    for k in range(STEM):
        here = starts + k
        letter = chars[np.minimum(here, max(len(chars) - 1, 0))]
        inside &= (here < end) & (letter != 32)
        stem = stem * np.uint64(256) + np.where(inside, letter, 0).astype(np.uint64)
    found, where = [words * _KIND[0], stem * _KIND[1]], [of, of]
    for gap in (1, 2):
        together = of[gap:] == of[:-gap]
        found.append((mix(words[:-gap] * _KIND[1 + gap]) + words[gap:])[together])
        where.append(of[gap:][together])
    return mix(np.concatenate(found)), np.concatenate(where)


@dataclass
class ToxicityModel:
    """Hashed features in ascending order with their weights, and the odds of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    usual: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        odds = np.full(len(texts), self.usual)
        if len(self.features):
            found, of = text_features(texts)
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[place] == found
            once = np.unique(np.c_[of[hit], place[hit]], axis=0)
            np.add.at(odds, once[:, 0], self.weights[once[:, 1]])
        return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def train(rows: Iterator[tuple[int, float, np.ndarray]], size: int) -> tuple[np.ndarray, float]:
    """FTRL-proximal over (label, importance, feature numbers) rows; the weights and the constant.

    Holds two sums a feature and one row at a time. The constant has no L1 penalty.
    """
    pull, squares = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    def constant() -> float:
        return -pull[size] / ((SMOOTHING + np.sqrt(squares[size])) / RATE + L2)

    for label, importance, at in rows:
        own, usual = weights(at), constant()
        slope = importance * (1 / (1 + np.exp(-np.clip(own.sum() + usual, -60, 60))) - label)
        places, values = np.append(at, size), np.append(own, usual)
        more = squares[places] + slope**2
        pull[places] += slope - (np.sqrt(more) - np.sqrt(squares[places])) / RATE * values
        squares[places] = more
    return weights(slice(0, size)), float(constant())


def _read_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, "body"):
        found, of = text_features(batch.column("body"))
        order = np.lexsort((found, of))
        found, of = found[order], of[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
        found, at = found[new].view(np.int64), np.searchsorted(of[new], np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.ListArray.from_arrays(at.astype(np.int32), found)],
                                         ["doc_id", "toxic", "features"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = LEARNED) -> ToxicityModel | None:
    """Fit a model to at most ``most`` documents of each label (doc_id, toxic), chosen by hashed id.

    Rows of ``labels`` without doc_id or with another value than 0 and 1 are not used; a document
    with both labels counts as toxic. Rows equal in doc_id count as one document. None if nothing
    is left. Neither the driver nor a task holds more than one of the texts at a time: features
    are counted by Spark, and the training rows stream through one task, once for each pass.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    known = written(known, "toxic-labels")
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not total:
        return None
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = written(sample.select("doc_id", "toxic", "body").mapInArrow(_read_features, "doc_id long, toxic int, features array<long>")
                     .groupBy("doc_id").agg(F.min(F.struct("toxic", "features")).alias("one")).select("doc_id", "one.*"), "toxic-features")

    common = (sample.select(F.explode("features").alias("feature")).groupBy("feature").count().where(F.col("count") >= LEAST_DOCUMENTS)
              .orderBy(F.desc("count"), "feature").limit(MOST_FEATURES))
    features = np.sort(np.array([r["feature"] for r in common.select("feature").toLocalIterator()], np.int64).view(np.uint64))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in batch.column("features"):
                own = own.values.to_numpy(zero_copy_only=False).view(np.uint64)
                place = np.minimum(np.searchsorted(features, own), max(len(features) - 1, 0))
                rows.append(place[features[place] == own].astype(np.int32).tobytes() if len(features) else b"")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(rows, pa.binary())], ["doc_id", "toxic", "at"])

    # A label of which only a part was chosen counts for all its documents.
    importance = {k: n / min(n, most) for k, n in total.items()}
    scale = sum(total.values()) / sum(min(n, most) for n in total.values())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((label, importance[label] / scale, np.frombuffer(at, np.int32))
                for batch in batches for label, at in zip(batch.column("toxic").to_pylist(), batch.column("at").to_pylist(), strict=True))
        weights, usual = train(rows, len(features))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([*features[used].view(np.int64).tolist(), None], pa.int64()), pa.array([*weights[used], usual])],
                                         ["feature", "weight"])

    passes = (sample.mapInArrow(numbered, "doc_id long, toxic int, at binary").withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
              .repartition(1).sortWithinPartitions("turn", F.xxhash64("turn", "doc_id")))
    learned = passes.select("toxic", "at").mapInArrow(fit, "feature long, weight double").collect()
    weights = sorted((r["feature"] % 2**64, r["weight"]) for r in learned if r["feature"] is not None)
    return ToxicityModel(np.array([f for f, _ in weights], np.uint64), np.array([w for _, w in weights]),
                         next(r["weight"] for r in learned if r["feature"] is None))


def _scorer(model: ToxicityModel | None) -> Callable[[pa.Array], dict[str, pa.Array]]:
    def read(texts: pa.Array) -> dict[str, pa.Array]:
        return {"score": pa.array(np.full(len(texts), 0.5) if model is None else model.scores(texts))}

    return read


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """How likely every whole text is toxic (0 to 1), from the text alone.

    Returns one row per input row: row (a struct of the input columns) and score. A null or
    empty text gets the score of a text without any learned feature; without a model every
    text gets 0.5. Repeated rows get equal scores. An empty table gives an empty result.
    """
    return per_text(docs, _scorer(model), "score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Scores of all documents, learned from the labels outside one fold, which held_out marks."""
    model = learn_toxicity(docs, labels.where(fold_of(folds) != held_out).select("doc_id", "toxic"))
    fold = F.crc32(F.col("row.doc_id").cast("string")) % folds
    return score_toxicity(docs, model).select("row.doc_id", F.coalesce(fold == held_out, F.lit(True)).alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
