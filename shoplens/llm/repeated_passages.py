"""Passages that occur more than once, found with suffix automata and removed.

Every window of so many consecutive words is judged: does the same sequence of words also
start anywhere else? Texts are compared in shards small enough for a task. The shard of a
window is given by its anchor, the run of ANCHOR_WORDS words in it with the least hash;
equal windows have equal anchors, so they always meet. Neighbouring windows that share
an anchor travel as one piece of text.

In each shard a suffix automaton is built over its distinct pieces. Streaming the pieces
through it gives, at every word, how often the window that ends there occurs. Pieces that
are alone with their anchor need no comparison, and an anchor with very many different
pieces is split further, so no task holds more than a bounded part of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import written
from shoplens.llm.words import in_pieces, mix, run_hashes, word_hashes

ANCHOR_WORDS = 8
#: Different pieces of one anchor that are compared in one automaton at most.
PIECES = 2000
#: Words of an automaton, about; small groups share one.
SHARD_WORDS = 100_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` consecutive values is; the first, if it comes again."""
    at, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = at[:len(at) - step], at[step:]
        at, have = np.where(values[right] < values[left], right, left), have + step
    return at


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of each text: anchor, a hash of all words, first word and number of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            words, first = word_hashes(batch.column("body"))
            anchors = run_hashes(words, ANCHOR_WORDS)
            at = _least(anchors, window - ANCHOR_WORDS + 1) if len(words) >= window else np.zeros(0, np.int64)
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(at)]
            inside = np.arange(len(at)) + window <= first[1:][doc]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
            starts = np.flatnonzero(new & inside)
            # A piece ends where the next begins, or with the last window of its text.
            size = np.minimum(np.diff(np.append(np.flatnonzero(new), len(at)))[np.searchsorted(np.flatnonzero(new), starts)],
                              first[1:][doc[starts]] - window + 1 - starts)
            ends = starts + size + window - 1
            sums = np.append(np.uint64(0), np.cumsum(words * _powers(_INVERSE, len(words))[:-1], dtype=np.uint64))
            marks = mix((sums[ends] - sums[starts]) * _powers(_BASE, len(words))[starts] + size.astype(np.uint64))
            lists = np.searchsorted(starts, first).astype(np.int32)
            listed = [pa.ListArray.from_arrays(pa.array(lists), pa.array(v)) for v in (
                anchors[at[starts]].view(np.int64), marks.view(np.int64),
                (starts - first[:-1][doc[starts]]).astype(np.int32), size.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("print"), *listed], ["print", "anchor", "mark", "start", "size"])
    return run


def _content(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of the wanted pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            words, first = word_hashes(batch.column("body"))
            wanted = batch.column("wanted")
            doc = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            flat = wanted.flatten()
            start = first[:-1][doc] + flat.field("start").to_numpy()
            size = flat.field("size").to_numpy() + window - 1
            at = np.cumsum(np.append(0, size))
            place = np.arange(at[-1]) + np.repeat(start - at[:-1], size)
            content = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(words[place].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*[flat.field(c) for c in ("anchor", "mark", "copies")], content],
                                             ["anchor", "mark", "copies", "words"])
    return run


def repeated_windows(texts: list[list[int]], copies: list[int], window: int) -> list[int]:
    """For each text a number whose bit k is set if the window at word k occurs more than once.

    A text counts as often as ``copies`` says. All texts go into one suffix automaton, whose
    states are told how often their strings end somewhere; each text then runs through it.
    """
    step: list[dict[int, int]] = [{}]
    link, size, count = [-1], [0], [0]

    def split(last: int, word: int, old: int) -> int:
        """A copy of a state for its shorter strings, which now also occur elsewhere."""
        new = len(size)
        step.append(step[old].copy())
        link.append(link[old])
        size.append(size[last] + 1)
        count.append(0)
        link[old] = new
        while last >= 0 and step[last].get(word) == old:
            step[last][word] = new
            last = link[last]
        return new

    for text, n in zip(texts, copies, strict=True):
        last = 0
        for word in text:
            old = step[last].get(word)
            if old is not None:
                last = old if size[old] == size[last] + 1 else split(last, word, old)
            else:
                new = len(size)
                step.append({})
                size.append(size[last] + 1)
                count.append(0)
                while last >= 0 and word not in step[last]:
                    step[last][word] = new
                    last = link[last]
                if last < 0:
                    link.append(0)
                else:
                    old = step[last][word]
                    link.append(-1)
                    link[new] = old if size[old] == size[last] + 1 else split(last, word, old)
                last = new
            count[last] += n
    for state in sorted(range(1, len(size)), key=size.__getitem__, reverse=True):
        count[link[state]] += count[state]

    found = []
    for text in texts:
        state = bits = 0
        for k, word in enumerate(text, 1 - window):
            state = step[state][word]
            while link[state] > 0 and size[link[state]] >= window:
                state = link[state]
            if k >= 0 and count[state] > 1:
                bits |= 1 << k
        found.append(bits)
    return found


def _compare(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run sorted pieces through automata of whole anchor groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[tuple[int, int], tuple[int, list[int]]] = {}
        held, current = 0, None

        def result() -> pa.RecordBatch:
            bits = repeated_windows([t for _, t in shard.values()], [n for n, _ in shard.values()], window)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*zip(*shard, strict=True), bits)], ["anchor", "mark", "bits"])

        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                for anchor, mark, n, words in zip(*[c.to_pylist() for c in batch.slice(a, 1000).columns], strict=True):
                    if held >= SHARD_WORDS and anchor != current:
                        yield result()
                        shard, held = {}, 0
                    current = anchor
                    if (anchor, mark) not in shard:
                        shard[anchor, mark] = n, words
                        held += len(words)
        if shard:
            yield result()
    return run


def _single_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Split pieces into their windows, each with a hash of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, mark, n, words in zip(*batch.columns, strict=True):
                runs = run_hashes(words.values.to_numpy().view(np.uint64), window)
                same = [pa.array(np.full(len(runs), v.as_py())) for v in (anchor, mark, n)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(runs))), pa.array(runs.view(np.int64))],
                                                 ["anchor", "mark", "copies", "k", "own"])
    return run


def _remove(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            n_words, n_removed, kept = [], [], []
            for body, found in zip(batch.column("body"), batch.column("found"), strict=True):
                words = body.as_buffer().to_pybytes().split()  # at ASCII white space
                gone = 0
                if found.is_valid and len(found):
                    start, bits = (found.values.field(c).to_numpy() for c in ("start", "bits"))
                    piece, k = np.nonzero(bits[:, None] >> np.arange(window) & 1)
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, start[piece] + k, 1)
                    np.add.at(edge, start[piece] + k + window, -1)
                    stays = np.cumsum(edge)[:-1] == 0
                    gone = int(len(words) - stays.sum())
                    n_words.append(len(words))
                    words = compress(words, stays.tolist())
                else:
                    n_words.append(len(words))
                n_removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "n_words", "n_removed", "kept"])
    return run


def remove_repeated(docs: DataFrame, window: int = 50, most_pieces: int = PIECES) -> DataFrame:
    """Remove every word in a window of ``window`` words that also occurs anywhere else.

    All occurrences go, the first one too, and windows are judged on the texts as given.
    Words are separated by ASCII white space and compared as they are. Returns one row per
    input row: row (a struct of the input columns), n_words, n_removed and kept (the words
    that stay, joined by one space).

    A null text has no words and gives an empty kept. Texts shorter than a window lose
    nothing. Rows that repeat a text of at least a window lose it, whatever their doc_id.
    Texts and windows are told apart by 64-bit hashes.
    """
    if not ANCHOR_WORDS <= window < 63:
        raise ValueError(f"window must be {ANCHOR_WORDS} to 62 words")
    texts = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("print"),
                        F.coalesce("text", F.lit("")).alias("body"))
    cut = written(texts.select("print", "body").mapInArrow(
        _cut(window), "print long, anchor array<long>, mark array<long>, start array<int>, size array<int>"), "pieces")
    pieces = cut.select("print", F.inline(F.arrays_zip("anchor", "mark", "start", "size")))

    # Only windows whose anchor comes again can.
    shared = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    pieces = written(pieces.join(shared, "anchor", "left_semi"), "shared-pieces")
    kinds = pieces.groupBy("anchor", "mark").agg(F.count("*").alias("copies"), F.min(F.struct("print", "start", "size")).alias("place"))
    kinds = written(kinds, "kinds")
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    alone = groups.where("kinds = 1").select("anchor")
    equal = kinds.join(alone, "anchor", "left_semi").select("anchor", "mark", (F.expr("shiftleft(1L, place.size)") - 1).alias("bits"))

    wanted = (kinds.join(groups.where("kinds > 1"), "anchor").groupBy(F.col("place.print").alias("of"))
              .agg(F.collect_list(F.struct("anchor", "mark", "copies", "place.start", "place.size")).alias("wanted")))
    content = written(texts.select("print", "body").join(wanted, F.col("print") == F.col("of")).select("body", "wanted")
                      .mapInArrow(_content(window), "anchor long, mark long, copies long, words array<long>"), "content")
    crowded = groups.where(F.col("kinds") > most_pieces).select("anchor")
    compared = (content.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "mark")
                .mapInArrow(_compare(window), "anchor long, mark long, bits long"))
    # Dealt by piece, not by anchor: these are the anchors with too many pieces for one task.
    windows = (content.join(crowded, "anchor", "left_semi").repartition("anchor", "mark").dropDuplicates(["anchor", "mark"])
               .mapInArrow(_single_windows(window), "anchor long, mark long, copies long, k long, own long"))
    again = windows.groupBy("own").agg(F.sum("copies").alias("n")).where("n > 1").select("own")
    split = windows.join(again, "own", "left_semi").groupBy("anchor", "mark").agg(F.expr("bit_or(shiftleft(1L, int(k)))").alias("bits"))

    repeated = written(equal.unionByName(compared).unionByName(split).where("bits <> 0"), "repeated")
    found = (pieces.join(repeated, ["anchor", "mark"]).groupBy(F.col("print").alias("of"))
             .agg(F.collect_set(F.struct("start", "bits")).alias("found")))
    schema = texts.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept")).schema
    return texts.join(found, F.col("print") == F.col("of"), "left").select("row", "body", "found").mapInArrow(_remove(window), schema)


def removal_report(docs: DataFrame, window: int) -> DataFrame:
    """Per document the number of words, of removed words, and the digest of what stays."""
    return remove_repeated(docs, window).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
