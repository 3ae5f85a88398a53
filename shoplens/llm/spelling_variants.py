"""Spelling variants: words that differ by one character, and the usual form of each.

Letters are hashed to a few symbols. Two words that differ by one character give reduced
words that are equal or differ by one symbol, so each reduced word is written out with its
one-edit neighbours, and these meet the reduced vocabulary in a join on 64-bit hashes. The
pairs that meet are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import written
from shoplens.llm.words import in_pieces, mix

#: Runs of the letters of the western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols of the reduced alphabet. Fewer give fewer neighbours and more pairs to compare.
SYMBOLS = 8
#: Frequent letters first, so that they get different symbols; other characters go by code point.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
#: A word's usual form occurs at least so many times as often.
TIMES_AS_OFTEN = 10

_SYMBOL = np.arange(1 << 16) % SYMBOLS
_SYMBOL[[ord(c) for c in BY_FREQUENCY]] = np.arange(len(BY_FREQUENCY)) % SYMBOLS
_VALUE = np.random.default_rng(20240607).integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every word of every whole text: doc_id and word, with A-Z in lower case. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", F.translate("word", CAPITALS, SMALL).alias("word"))


def reduced_hashes(words: pa.Array, neighbours: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced words, or of their neighbours, and the word that each belongs to.

    A pair of neighbours needs to meet once only. So of the one-edit neighbourhood, insertions
    are left to the longer word, and a replacement to the word with the smaller symbol there.
    Equal symbols in a row give one deletion.
    """
    flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    size = pa.compute.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    symbol, of = _SYMBOL[flat & 0xFFFF], np.repeat(np.arange(len(words)), size)
    place = np.arange(len(flat)) - start[of]
    power = np.cumprod(np.append(np.uint64(1), np.full(size.max(initial=0), _STEP, np.uint64)))[place]
    term = _VALUE[symbol] * power
    total = np.append(np.uint64(0), np.cumsum(term))
    whole = total[start + size] - total[start]
    if not neighbours:
        return mix(whole).view(np.int64), np.arange(len(words))
    before = total[:-1] - total[start[of]]
    new = (place == 0) | (symbol != np.append(-1, symbol[:-1]))
    found, where = [(before + (whole[of] - before - term) * _BACK)[new]], [of[new]]
    for other in range(1, SYMBOLS):
        smaller = symbol < other
        found.append((whole[of] - term + _VALUE[other] * power)[smaller])
        where.append(of[smaller])
    return mix(np.concatenate(found)).view(np.int64), np.concatenate(where)


def _hashed(words: DataFrame, neighbours: bool) -> DataFrame:
    """One row for each hash of each word: key and word, or for neighbours key and the word's own hash."""
    kept = "id" if neighbours else "word"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "word", 1 << 17):
            keys, of = reduced_hashes(batch.column("word"), neighbours)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(kept).take(pa.array(of, pa.int32()))], ["key", kept])

    return words.select(F.xxhash64("word").alias("id"), "word").mapInArrow(run, f"key long, {kept} {'long' if neighbours else 'string'}")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced character.

    ``words`` has distinct, non-null strings in the column word. Returns a and b, each pair once.
    """
    reduced = _hashed(words, neighbours=False)
    other = reduced.select("key", F.col("word").alias("b"))
    # The vocabulary is far smaller than its neighbours, so these are not sorted but looked up in it.
    met = _hashed(words, neighbours=True).join(other.hint("shuffle_hash"), "key")
    close = words.select(F.xxhash64("word").alias("id"), F.col("word").alias("a")).join(met, "id").select("a", "b")
    equal = reduced.withColumnRenamed("word", "a").join(other, "key").where("a < b").select("a", "b")
    return close.unionByName(equal).where(F.levenshtein("a", "b", 1) == 1)


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where each word (word, form) gets by following forms: (word, root). Steps double each time.

    Every form is far more frequent than its word, so chains are short and never closed.
    """
    roots, moved = written(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")), "roots")
        roots, moved = further.drop("on"), not further.where("on").isEmpty()
    return roots


def spelling_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Group the words of a text collection by the spelling they are variants of.

    ``occurrences`` has a row with the column word for every time that a word occurs. Words of
    at least ``least_length`` characters and ``least_count`` occurrences are returned, one row
    each: word; form, the most frequent word near it (ties: the smallest) if that occurs
    TIMES_AS_OFTEN as often or more, otherwise null; root, where following forms ends, the word
    itself without a form; n, its occurrences; n_near, the words near it; form_n, those of its form.

    Null words and other columns are ignored; an empty table gives an empty result.
    """
    long = occurrences.where(F.length("word") >= least_length)
    counted = written(long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    pairs = near_words(counted)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = counted.select(F.col("word").alias("b"), F.col("n").alias("near_n")).join(both.select("p.a", "p.b"), "b")
    # most frequent first, then in code-point order
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "b", "near_n")).alias("best"))
    often = F.col("best.near_n") >= TIMES_AS_OFTEN * F.col("n")
    found = written(counted.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near_n")).alias("form_n")), "near-words")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
