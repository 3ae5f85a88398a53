"""Language identification with string kernels.

Two texts are as alike as the share of short byte sequences that occur in both (a
blended-spectrum presence kernel). Each text is compared with a fixed set of landmark
texts (Nyström), and one kernel ridge regression per language, one against the rest,
turns these similarities into scores. A batch of texts is scored with two matrix products.

Scores only tell the known languages from each other: for any text they add up to 1. Whether
a text is in its best language at all shows in its likeness to that language's landmarks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import fold_of, per_text
from shoplens.llm.words import in_pieces, text_bytes

#: Lengths of the byte sequences, and the number of places they are hashed to.
SPECTRUM, PLACES = (1, 2, 3, 4), 1 << 14
#: Documents to learn from, and landmarks, per language at most.
LEARNED, LANDMARKS = 300, 24
RIDGE = 1e-2
#: Texts compared at a time.
ROWS = 128
#: Words of the openings that show how alike short texts of a language are.
OPENINGS = (3, 6, 12, 25, 50, 100)
#: A text is unlike a language below this share of the usual likeness, if so few of its own texts are.
UNLIKE, OWN_UNLIKE = 0.5, 0.01
UNKNOWN = "und"
LETTER = r"\p{L}"


def presence(texts: pa.Array) -> np.ndarray:
    """For each text a row of zeros and ones: which byte sequences occur in it."""
    chars, at = text_bytes(pc.utf8_lower(texts))
    out = np.zeros((len(texts), PLACES), np.uint8)
    for row, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        for c in range(a, b, 1 << 16):
            some = chars[c:min(b, c + (1 << 16) + max(SPECTRUM) - 1)].astype(np.uint32)
            value = np.zeros(len(some), np.uint32)
            for k in range(max(SPECTRUM)):
                value = value[:len(some) - k] * np.uint32(0x01000193) + some[k:] + np.uint32(1)
                if k + 1 in SPECTRUM:
                    out[row, (value * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
    return out


def _sizes(texts: np.ndarray) -> np.ndarray:
    return np.maximum(texts.sum(1, dtype=np.int64), 1)


def _kernel(texts: np.ndarray, others: np.ndarray) -> np.ndarray:
    shared = texts.astype(np.float32) @ others.astype(np.float32).T
    return shared / np.sqrt(_sizes(texts))[:, None] / np.sqrt(_sizes(others))


def _likeness(kernel: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The share of the smaller text's sequences that are in the larger one, beyond chance.

    Unlike the kernel it hardly depends on how long the texts are: 1 if one holds the other,
    and about 0 if they have no more places in common than random ones would.
    """
    small, large = np.minimum(sizes[:, None], others), np.maximum(sizes[:, None], others)
    chance = np.minimum(large / PLACES, 0.999)
    return (kernel * np.sqrt(large / small) - chance) / (1 - chance)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    #: The language of each landmark, and the least likeness to those of a language.
    of: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def read(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each language, and whether each text is like the best one's landmarks."""
        kernel = _kernel(texts, self.landmarks)
        scores = kernel @ self.weights[:-1] + self.weights[-1]
        best, own = scores.argmax(1), np.eye(len(self.languages))[self.of]
        alike = _likeness(kernel, _sizes(texts), _sizes(self.landmarks)) @ (own / own.sum(0))
        return scores, alike[np.arange(len(texts)), best] >= self.least[best]


def _least_likeness(texts: np.ndarray, openings: np.ndarray, of: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each language the likeness to its landmarks that its own texts, short ones too, have at least.

    No text is compared with itself. A language with a single text has no limit.
    """
    landmarks, alike = texts[marks], []
    for some in (texts, openings):
        others = of[:, None] == of[marks]
        others[marks, np.arange(len(marks))] = False
        likeness = _likeness(_kernel(some, landmarks), _sizes(some), _sizes(landmarks))
        alike.append(np.where(others.any(1), (likeness * others).sum(1) / np.maximum(others.sum(1), 1), -np.inf))
    per_language = [np.concatenate([a[of == k] for a in alike]) for k in range(of.max() + 1)]
    return np.array([min(UNLIKE * np.median(a), np.quantile(a, OWN_UNLIKE, method="lower")) for a in per_language])


def fit(texts: np.ndarray, openings: np.ndarray, languages: list[str]) -> LanguageModel:
    """Learn from presence rows of texts and of their first words, and the texts' languages."""
    names, of = np.unique(np.array(languages, object), return_inverse=True)
    marks = np.concatenate([np.flatnonzero(of == k)[:LANDMARKS] for k in range(len(names))])
    landmarks = texts[marks]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    large = values > 1e-6 * values[-1]
    root = vectors[:, large] / np.sqrt(values[large])
    features = np.c_[_kernel(texts, landmarks) @ root, np.ones(len(texts))]
    # Each language counts alike, however many documents it has here.
    weight = (1 / np.bincount(of))[of][:, None]
    target = np.eye(len(names))[of]
    penalty = RIDGE * np.eye(features.shape[1])
    penalty[-1, -1] = 0
    solved = np.linalg.lstsq(features.T @ (weight * features) + penalty, features.T @ (weight * target), rcond=None)[0]
    return LanguageModel(list(names), landmarks, of[marks], _least_likeness(texts, openings, of, marks),
                         np.r_[root @ solved[:-1], solved[-1:]].astype(np.float32))


def learn_languages(docs: DataFrame, usable: Column, most: int = LEARNED) -> LanguageModel | None:
    """Fit a model to the text and lang of at most ``most`` usable documents per language.

    Rows without lang or without a letter are not used, and of rows that share a doc_id one is.
    None if nothing is left.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("doc_id", "lang").distinct()
              .withColumn("k", F.row_number().over(first)).where(F.col("k") <= most).select("doc_id", F.lit(True).alias("chosen")))
    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A doc_id that many rows share is learned from once.
    sample = found.groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("r")).select("doc_id", "r.lang", "r.text")

    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([r.tobytes() for r in np.packbits(presence(texts), axis=1)], pa.binary())

    def opening(text: str) -> str:
        words = OPENINGS[crc32(text.encode()) % len(OPENINGS)]
        return " ".join(text.split(maxsplit=words)[:words])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            texts = batch.column("text")
            openings = pa.array([opening(t) for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), packed(texts), packed(openings)],
                                             ["doc_id", "lang", "seen", "opening"])

    rows = sample.mapInArrow(run, "doc_id long, lang string, seen binary, opening binary").orderBy("doc_id", "lang", "seen", "opening").collect()
    if not rows:
        return None
    seen, openings = (np.unpackbits(np.frombuffer(b"".join(r[c] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
                      for c in ("seen", "opening"))
    return fit(seen, openings, [r["lang"] for r in rows])


def _scorer(model: LanguageModel) -> Callable[[pa.Array], dict[str, pa.Array]]:
    names = np.array(model.languages, object)

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        parts = [model.read(presence(texts[a:a + ROWS])) for a in range(0, len(texts), ROWS)]
        scores, familiar = (np.concatenate(p) for p in zip(*parts, strict=True))
        best = scores.argmax(1)
        letters = pc.match_substring_regex(texts, LETTER)
        score = pc.if_else(letters, pa.array(np.clip(scores.max(1), 0, 1).astype(float)), 0.0)
        return {"lang_pred": pc.if_else(letters, pa.array(names[best], pa.string()), UNKNOWN), "score": score,
                "familiar": pc.and_(letters, pa.array(familiar))}

    return read


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text, from the text alone.

    Returns one row per input row: row (a struct of the input columns), lang_pred, score
    (0 to 1) and familiar: whether the text is like those that lang_pred was learned from,
    and not only nearer to them than to the other languages. Texts that are null, empty or
    without a letter get ``und``, score 0 and false, as do all texts without a model.
    Repeated rows get equal results.
    """
    if model is None:
        return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(False).alias("familiar"))
    return per_text(docs, _scorer(model), "lang_pred string, score double, familiar boolean")


def language_report(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predicted languages of all documents, learned from those outside one fold.

    held_out marks the documents of that fold, whose lang was never read.
    """
    outside = fold_of(folds) != held_out
    model = learn_languages(docs, outside)
    fold = F.crc32(F.col("row.doc_id").cast("string")) % folds
    return predict_languages(docs, model).select("row.doc_id", F.coalesce(fold == held_out, F.lit(True)).alias("held_out"),
                                                 "lang_pred", "score")
