"""Quality of documents from the quality of their lines.

A linear-chain conditional random field labels every line good or bad. A line is seen
through its own features and those of the lines next to it, and neighbouring lines tend
to share a label. The chance that a line is good, found by the forward-backward method,
is averaged over the document, weighted by the length of the lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import fold_of, per_text
from shoplens.llm.words import in_pieces, text_bytes, word_hashes, word_starts

#: Documents to learn from, and consecutive lines of each, at most.
LEARNED, LEARNED_LINES = 2000, 500
STEPS, RATE, PENALTY = 250, 0.2, 1e-3
NEWLINE = 10

#: Kinds of characters that are counted in a line.
_KINDS = [np.isin(np.arange(256), list(kind)).astype(np.int32)
          for kind in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~")]


def _own_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line with any word its features and its bytes, and the first line of each text (and the end)."""
    chars, at = text_bytes(texts)
    if not len(chars):
        return np.zeros((0, len(_KINDS) + 3)), np.zeros(0), np.zeros(len(at), np.int64)
    breaks = np.flatnonzero(chars == NEWLINE) + 1
    lines = np.unique(np.concatenate([at[:-1], breaks]))
    lines = lines[lines < len(chars)]
    sizes = np.diff(lines, append=len(chars))
    words, _ = word_hashes(texts)
    starts, _ = word_starts(chars, at)
    n_words = np.diff(np.searchsorted(starts, np.append(lines, len(chars))))
    line_of = np.repeat(np.arange(len(lines)), n_words)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (line_of[1:] == line_of[:-1])
    repeated = np.bincount(line_of[again], minlength=len(lines))
    count = np.maximum(n_words, 1)
    features = np.c_[tuple(np.minimum(np.add.reduceat(kind[chars], lines) / count, 4) for kind in _KINDS)
                     + (repeated / count, np.log1p(sizes / count), np.log1p(n_words))]
    full = n_words > 0
    return features[full], sizes[full].astype(float), np.searchsorted(lines[full], at)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same with a constant and the features of the lines before and after, zero beyond the text."""
    own, sizes, first = _own_features(texts)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    before[starts], after[ends] = 0, 0
    return np.c_[np.ones(len(own)), own, before, after], sizes, first


def _passed(odds: np.ndarray, stay: float) -> np.ndarray:
    """What a line with these log-odds tells the next one, if equal labels weigh ``stay``."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def marginals(odds: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each line is good, and that it has the label of the next line.

    All documents go forward and backward side by side, one line a step.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, longest = first[:-1][order], int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), "left")
    forward, backward = odds.copy(), np.zeros_like(odds)
    for t in range(1, longest):
        now = starts[:active[t]] + t
        forward[now] += _passed(forward[now - 1], stay)
    for t in range(longest - 2, -1, -1):
        now = starts[:active[t + 1]] + t
        backward[now] = _passed(backward[now + 1] + odds[now + 1], stay)
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))
    same = np.zeros_like(odds)
    inner = np.ones(len(odds), bool)
    inner[(first[1:] - 1)[sizes > 0]] = False
    i = np.flatnonzero(inner)
    a, b = forward[i], backward[i + 1] + odds[i + 1]
    equal, other = np.logaddexp(a + b + stay, stay), np.logaddexp(a, b)
    same[i] = 1 / (1 + np.exp(np.clip(other - equal, -60, 60)))
    return good, same


@dataclass
class QualityModel:
    """Line weights after scaling, the weight of equal neighbours, and the fit of the document score."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    stay: float
    slope: float
    shift: float
    usual: float

    def document_scores(self, features: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        good, _ = marginals((features - self.middle) / self.spread @ self.weights, first, self.stay)
        share = _averages(good, sizes, first)
        score = 1 / (1 + np.exp(-(self.slope * (share - 0.5) + self.shift)))
        return np.where(np.diff(first) > 0, score, self.usual)


def _averages(values: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = lambda x: np.diff(np.append(0, np.cumsum(x))[first])
    return total(values * sizes) / np.maximum(total(sizes), 1e-9)


def fit(features: np.ndarray, sizes: np.ndarray, first: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn from lines whose label is that of their document. Both labels weigh the same."""
    middle, spread = features.mean(0), features.std(0) + 1e-6
    middle[0], spread[0] = 0, 1
    x, lines = (features - middle) / spread, np.diff(first)
    share = np.array([1 - labels.mean(), labels.mean()])
    # A document counts as one, however many lines it has.
    of_doc = 0.5 / np.maximum(share[labels], 1e-9) / np.maximum(lines, 1) / len(labels)
    weight, target = np.repeat(of_doc, lines), np.repeat(labels, lines).astype(float)
    inner = np.ones(len(x))
    inner[(first[1:] - 1)[lines > 0]] = 0
    values = np.zeros(x.shape[1] + 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        good, same = marginals(x @ values[:-1], first, values[-1])
        slope = np.append(x.T @ (weight * (target - good)), (weight * inner * (1 - same)).sum()) - PENALTY * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(middle, spread, values[:-1], float(values[-1]), 1.0, 0.0, float(labels.mean()))
    good, _ = marginals(x @ values[:-1], first, model.stay)
    at, known = (_averages(good, sizes, first) - 0.5)[lines > 0], labels[lines > 0]
    fitted = np.zeros(2)
    for _ in range(30):  # Newton's method for one slope and one shift
        z = np.c_[at, np.ones(len(at))]
        p = 1 / (1 + np.exp(-np.clip(z @ fitted, -30, 30)))
        curve = z.T @ (z * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        fitted = fitted + np.linalg.solve(curve, z.T @ (known - p) - 1e-2 * fitted)
    model.slope, model.shift = map(float, fitted)
    return model


def learn_quality(labelled: DataFrame, most: int = LEARNED) -> QualityModel | None:
    """Fit a model to at most ``most`` documents (doc_id, text, quality), chosen by hashed id.

    Of a text with more than LEARNED_LINES lines, that many in a row are learned from, beginning
    at a hashed place. Rows equal in doc_id count as one document, so the driver never gets more
    than a known number of lines. Rows without doc_id or with another quality than 0 and 1 are not used. None if the rest
    doesn't hold both labels.
    """
    usable = labelled.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            features, sizes, first = line_features(batch.column("body"))
            table = np.c_[features, sizes].astype(np.float32)
            spare = np.maximum(np.diff(first) - LEARNED_LINES, 0)
            begin = first[:-1] + [crc32(str(i).encode()) % (n + 1) for i, n in zip(batch.column("doc_id").to_pylist(), spare.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int32()),
                 pa.array([table[a:b].tobytes() for a, b in zip(begin, begin + np.diff(first) - spare, strict=True)], pa.binary())],
                ["doc_id", "quality", "lines"])

    lines = sample.mapInArrow(run, "doc_id long, quality int, lines binary")
    rows = lines.groupBy("doc_id").agg(F.min(F.struct("quality", "lines")).alias("one")).select("doc_id", "one.*").orderBy("doc_id").collect()
    labels = np.array([r["quality"] for r in rows], np.int64)
    if len(set(labels.tolist())) < 2:
        return None
    width = line_features(pa.array(["a"]))[0].shape[1] + 1
    tables = [np.frombuffer(r["lines"], np.float32).reshape(-1, width) for r in rows]
    table = np.concatenate(tables).astype(float)
    return fit(table[:, :-1], table[:, -1], np.cumsum([0, *map(len, tables)]), labels)


def _scorer(model: QualityModel | None) -> Callable[[pa.Array], dict[str, pa.Array]]:
    def read(texts: pa.Array) -> dict[str, pa.Array]:
        if model is None:
            return {"score": pa.array(np.full(len(texts), 0.5))}
        return {"score": pa.array(model.document_scores(*line_features(texts)))}

    return read


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The quality of every whole text (0 to 1, higher is better), from the text alone.

    Returns one row per input row: row (a struct of the input columns) and score. A text
    without a word, or null, gets the share of good documents among those learned from;
    without a model every text gets 0.5. Repeated rows get equal scores.
    """
    return per_text(docs, _scorer(model), "score double")


def quality_report(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Scores of all documents, learned from the labels outside one fold, which held_out marks."""
    known = labels.where(fold_of(folds) != held_out).select("doc_id", "quality")
    model = learn_quality(docs.select("doc_id", "text").join(known, "doc_id"))
    scored = score_quality(docs, model)
    fold = F.crc32(F.col("row.doc_id").cast("string")) % folds
    return scored.select("row.doc_id", F.coalesce(fold == held_out, F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
