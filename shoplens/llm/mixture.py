"""Mixing sources to target weights.

The words of each source are packed into blocks of one length. The mix is a row of output
shards with a fixed number of slots. For every shard the number of slots of each source is
drawn at random, such that the totals come out at the targets; a source's slots then go
through its blocks in a pseudorandom order, and start again when all have been taken.
Slots and blocks meet in a join on source and block number.

Where there are thousands of sources, neighbours share a lot: shards draw slots for each lot,
and a pseudorandom order deals a lot's slots to its sources. No task and no driver holds them all.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import WORD, written
from shoplens.llm.permutation import permuted
from shoplens.llm.words import in_pieces, text_bytes, word_starts
from shoplens.operators.ranking import positions

#: Words of a block, and slots of an output shard.
BLOCK_WORDS, SHARD_SLOTS = 64, 16_384
#: Shards draw for so many lots of sources; up to this number each source is a lot of its own.
LOTS = 4096
#: Documents are packed in groups of about so many words, so no source is packed in one task.
GROUP_WORDS = 1 << 21
#: Largest number of slots that the random generator can split; larger ones are split in proportion.
DRAWABLE = 10**9


def _unit(sources: DataFrame, share: float, most: float) -> float:
    """What a source gets for a weight of 1, so that all targets add up to ``share`` of all words.

    No target exceeds ``most`` times its source's words; what is above goes to the other
    sources by weight, until none is above.
    """
    unit, full = 0.0, -1
    while True:
        above = F.col("weight") * unit > most * F.col("words")
        r = sources.agg(F.sum("words").alias("words"), F.count(F.when(above, 1)).alias("full"),
                        F.sum(F.when(above, most * F.col("words"))).alias("used"), F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if r["full"] == full:
            return unit
        if not r["open"]:
            return sys.float_info.max
        unit, full = (share * r["words"] - (r["used"] or 0)) / r["open"], r["full"]


def _drawn(counts: np.ndarray, n: int, random: np.random.Generator) -> np.ndarray:
    """How many of n slots, drawn without replacement, fall on each source."""
    total = int(counts.sum())
    if total < DRAWABLE:
        return random.multivariate_hypergeometric(counts, n, method="marginals")
    exact = counts * (n / total)
    out = np.minimum(exact.astype(np.int64), counts)
    for i in np.argsort(out - exact)[:n - int(out.sum())]:
        out[i] += 1
    return out


def shard_counts(shard: int, slots: np.ndarray, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each source in a shard, and in all shards before it.

    Counts follow the multinomial distribution under the condition that all shards together
    give ``slots``. The row of shards is halved again and again, each time with a draw that
    depends on the half alone, so every task finds its own shard's counts by itself.
    """
    total = int(slots.sum())
    low, high, before, here = 0, -(-total // shard_slots), np.zeros_like(slots), slots.copy()
    while high - low > 1:
        middle = (low + high) // 2
        left = _drawn(here, (middle - low) * shard_slots, np.random.default_rng([seed, low, high]))
        if shard < middle:
            high, here = middle, left
        else:
            low, here, before = middle, here - left, before + left
    return here, before


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, "body"):
        size = np.diff(word_starts(*text_bytes(batch.column("body")))[1])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(size, pa.int64())], ["doc_id", "print", "source", "size"])


def _draw(slots: np.ndarray, shard_slots: int, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each shard, its number of slots of every lot, and the lot's slots in the shards before."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                counts, before = shard_counts(int(shard), slots, shard_slots, seed)
                lot = np.flatnonzero(counts)
                yield pd.DataFrame({"lot": lot, "before": before[lot], "n": counts[lot]})
    return run


def _fill(seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The source and the block of every slot that a shard has drawn for a lot."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lot, before, n, numbers, slots, blocks in frame.itertuples(index=False, name=None):
                ends = np.cumsum(slots)
                place = permuted(before + np.arange(n), int(ends[-1]), seed * 1_000_003 - lot - 1)
                source = np.searchsorted(ends, place, "right")
                turn, block = np.divmod(place - (ends - slots)[source], blocks[source])
                order = np.lexsort((turn, source))
                changes = np.flatnonzero(np.diff(source[order]) | np.diff(turn[order])) + 1
                for same in np.split(order, changes):
                    k = source[same[0]]
                    block[same] = permuted(block[same], int(blocks[k]), seed * 1_000_003 + int(numbers[k]) * 1009 + int(turn[same[0]]))
                yield pd.DataFrame({"source_number": numbers[source], "source_block": block})
    return run


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 1,
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, most_lots: int = LOTS) -> DataFrame:
    """Choose how often every part of every document is taken, so that sources meet their targets.

    Sources, ordered by code point with null last, get ``weights`` in turn, repeating.
    Targets add up to ``share`` times all words, but none exceeds ``most`` times its source's
    words; what is above is shared anew among the others. There may be any number of sources.

    Returns one row per input row: row (a struct of the input columns), size (words),
    source_size, target (of the source), taken (words that the mix takes, repeats counted)
    and parts, an array of (begin, words, times) in text order. A part is what one block
    holds of the document. A block is taken at most ``most`` times, rounded up.

    A null or empty text has size 0, no parts and is never taken; null is a source of its
    own. Rows equal in doc_id, text and source each count in sizes and targets; they share their
    blocks, so the mix takes the same of each. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("doc_id", "text", "source").alias("print"))
    texts = rows.select("doc_id", "print", F.col("row.source").cast("string").alias("source"), F.coalesce("row.text", F.lit("")).alias("body"))
    lines = written(texts.mapInArrow(_sizes, "doc_id long, print long, source string, size long"), "sizes")
    lines = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))

    totals = lines.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    ranked = positions(totals, [F.col("source").asc_nulls_last()], "number").withColumn("number", F.col("number") - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = written(ranked.withColumn("weight", weight), "sources")
    unit = _unit(sources, share, most)
    count, words = sources.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    numbers = sources.select(F.col("source").alias("of"), "number", F.col("words").alias("source_size"),
                             F.least(F.col("weight") * unit, most * F.col("words")).alias("target"))
    numbered = lines.join(numbers, F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")

    # Pack each group of a source on its own, then number the blocks through the source.
    groups = max(1, words // GROUP_WORDS)
    order = Window.partitionBy("number", "group").orderBy("print", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = written(numbered.withColumn("group", F.pmod(F.xxhash64("print", F.lit(seed)), F.lit(groups)))
                     .withColumn("end", F.sum("size").over(order)), "placed")
    blocks = placed.groupBy("number", "group").agg(F.ceil(F.max("end") / block_words).alias("n"))
    before = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    firsts = blocks.select(F.col("number").alias("of"), F.col("group").alias("in"), (F.sum("n").over(before) - F.col("n")).alias("first"))

    slots = F.round(F.col("blocks") * F.col("target") / F.col("source_size")).cast("long")
    filled = (blocks.groupBy("number").agg(F.sum("n").alias("blocks")).join(numbers.where("source_size > 0"), "number")
              .select("number", "blocks", slots.alias("slots")).where("slots > 0"))
    lot = F.floor(F.col("number") * min(count, most_lots) / max(count, 1)).alias("lot")
    members = F.array_sort(F.collect_list(F.struct("number", "slots", "blocks")))
    lots = written(filled.groupBy(lot).agg(F.sum("slots").alias("total"), members.alias("m")), "lots")
    lot_slots = np.zeros(min(count, most_lots), np.int64)
    for r in lots.select("lot", "total").collect():
        lot_slots[r["lot"]] = r["total"]
    shards = -(-int(lot_slots.sum()) // shard_slots)
    tasks = max(1, min(shards, 10_000))
    drawn = spark.range(0, shards, 1, tasks).mapInPandas(_draw(lot_slots, shard_slots, seed), "lot long, before long, n long")
    # Spark takes what Python tasks return for as small as their input, and would broadcast it
    # through the driver. What has rows for shards, blocks or documents meets in merge joins.
    taken = (drawn.hint("merge").join(lots, "lot").select("lot", "before", "n", "m.number", "m.slots", "m.blocks")
             .repartition(tasks, "lot", "before")  # few rows, but each stands for thousands of slots
             .mapInPandas(_fill(seed), "source_number long, source_block long")
             .groupBy("source_number", "source_block").agg(F.count("*").alias("times")))

    start, end = F.col("end") - F.col("size"), F.col("end")
    last = F.ceil(end / block_words) - 1
    pieces = (placed.where("size > 0").join(firsts, (F.col("number") == F.col("of")) & (F.col("group") == F.col("in")))
              .select("*", F.explode(F.sequence(F.floor(start / block_words), last)).alias("k")))
    begin = F.greatest(start, F.col("k") * block_words)
    pieces = pieces.select("doc_id", "print", "number", (F.col("first") + F.col("k")).alias("block"),
                           (begin - start).alias("begin"),
                           (F.least(end, (F.col("k") + 1) * block_words) - begin).alias("words"))
    joined = pieces.join(taken.hint("merge"), (F.col("number") == F.col("source_number")) & (F.col("block") == F.col("source_block")), "left")
    times = F.coalesce("times", F.lit(0)).alias("times")
    found = joined.groupBy(F.col("doc_id").alias("id"), F.col("print").alias("mark")).agg(
        F.sum(F.col("words") * times).alias("taken"), F.array_sort(F.collect_list(F.struct("begin", "words", times))).alias("parts"))

    facts = placed.select(F.col("doc_id").alias("id"), F.col("print").alias("mark"), "size", "source_size", "target")
    same = lambda other: F.col("doc_id").eqNullSafe(other["id"]) & (F.col("print") == other["mark"])
    return (rows.join(facts.hint("merge"), same(facts)).drop("id", "mark").join(found.hint("merge"), same(found), "left")
            .select("row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("parts", F.array().cast(found.schema["parts"].dataType)).alias("parts")))


def taken_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: the input columns, with only the taken part of each text.

    A document whose parts are taken several times gives several rows; the first holds all
    that is taken at least once, the second what is taken at least twice, and so on.
    Documents that the mix leaves out give none.
    """
    names = mixed.schema["row"].dataType.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            source, texts = [], []
            for k, (text, parts) in enumerate(zip(batch.column("body").to_pylist(), batch.column("parts").to_pylist(), strict=True)):
                starts = None
                for turn in range(1, max(p["times"] for p in parts) + 1):
                    kept = [p for p in parts if p["times"] >= turn]
                    source.append(k)
                    if len(kept) == len(parts):
                        texts.append(text)
                        continue
                    starts = starts or [*(m.start() for m in re.finditer(WORD, text)), len(text)]
                    texts.append("".join(text[starts[p["begin"]]:starts[p["begin"] + p["words"]]] for p in kept))
            rows = batch.column("row").take(pa.array(source, pa.int32()))
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(names, rows.flatten(), strict=True)], names)

    return mixed.where("taken > 0").select("row", "parts", F.col("row.text").alias("body")).mapInArrow(run, mixed.schema["row"].dataType)


def mix_report(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Per document its size, its source's size and target, and the words taken."""
    return mix_sources(docs, weights).select("row.doc_id", "size", "source_size", "target", "taken")
