"""Benchmark items that leaked into training texts.

The items are kept in an inverted index whose terms are runs of three words. Every passage
of every document is a query: BM25 ranks items by the terms they share with it, and all
items above a threshold are retrieved. Postings come in blocks with their largest weight,
so a search skips each block that cannot reach the threshold (block-max WAND). A hit counts
only if the words of the question and of the answer are really in the passage.

Weights are divided by the score an item gets with its own text, so a passage that holds
the whole item scores 1 for any item, and one threshold fits all.

Words of short items meet by chance, so these count only as one exact run of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import written
from shoplens.llm.words import in_pieces, run_hashes, word_hashes

TERM_WORDS = 3
K1, B = 1.2, 0.75
#: Items of an index, which is what a task holds; more items are searched in several rounds.
INDEX_ITEMS = 20_000
#: Postings of a block.
BLOCK = 32
#: Least share of an item's own score, and of the words of question and answer.
THRESHOLD, OVERLAP = 0.5, 0.6
#: Items with fewer words must stand in the text exactly, the answer right after the question.
LEAST_WORDS = 8
END = 1 << 62

HITS = "doc_id long, text_hash long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


@dataclass
class Postings:
    """Items with a term, in order, with their weights, and the largest weight of each block."""

    items: list[int]
    weights: list[float]
    block_last: list[int]
    block_most: list[float]
    most: float


@dataclass
class Index:
    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray
    most: np.ndarray
    postings: list[Postings]
    passage_words: int
    marks: np.ndarray
    #: By number of words: the hash of each short item, in order, and its id.
    short: dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass
class Collection:
    """What item weights depend on besides the item: facts about all items with enough words."""

    items: int
    mean_words: float
    most_words: int
    #: Terms in order, and the number of items with each; they cover at least the items to be indexed.
    terms: np.ndarray
    holding: np.ndarray


def build_index(ids: list[int], questions: list[str], answers: list[str], among: Collection | None = None) -> Index:
    """Index items by the three-word runs of question and answer together, and short ones whole.

    ``among`` describes all items where these are only a part.
    """
    words = [word_hashes(pa.array(part, pa.string()), lower=True) for part in (questions, answers)]
    parts = [[h[a:b] for a, b in zip(at[:-1], at[1:], strict=True)] for h, at in words]
    whole = [np.concatenate(p) for p in zip(*parts, strict=True)]
    fit = [k for k, w in enumerate(whole) if len(w) >= LEAST_WORDS]
    short = {}
    for size in range(2, LEAST_WORDS):
        if some := [k for k, w in enumerate(whole) if len(w) == size and all(len(p[k]) for p in parts)]:
            hashes = np.concatenate([run_hashes(whole[k], size) for k in some])
            order = np.argsort(hashes, kind="stable")
            short[size] = hashes[order], np.array([ids[k] for k in some])[order]
    runs = [np.unique(run_hashes(whole[k], TERM_WORDS), return_counts=True) for k in fit]
    lengths = np.array([len(whole[k]) for k in fit])
    terms, holding = np.unique(np.concatenate([r[0] for r in runs] or [np.zeros(0, np.uint64)]), return_counts=True)
    among = among or Collection(len(fit), float(lengths.mean()) if len(fit) else 1.0, int(max(lengths, default=1)), terms, holding)
    holding = among.holding[np.searchsorted(among.terms, terms)]
    idf = np.log1p((among.items - holding + 0.5) / (holding + 0.5))
    lists: list[tuple[list[int], list[float]]] = [([], []) for _ in terms]
    for item, (run, count) in enumerate(runs):
        at = np.searchsorted(terms, run)
        weight = idf[at] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / among.mean_words))
        for t, w in zip(at.tolist(), (weight / weight.sum()).tolist(), strict=True):
            lists[t][0].append(item)
            lists[t][1].append(w)
    postings = [Postings(i, w, [i[min(a + BLOCK, len(i)) - 1] for a in range(0, len(i), BLOCK)],
                         [max(w[a:a + BLOCK]) for a in range(0, len(i), BLOCK)], max(w)) for i, w in lists]
    marks = np.zeros(1 << 20, bool)
    marks[terms & np.uint64(len(marks) - 1)] = True
    return Index([ids[k] for k in fit], [np.unique(parts[0][k]) for k in fit], [np.unique(parts[1][k]) for k in fit],
                 terms, np.array([p.most for p in postings]), postings, among.most_words, marks, short)


def search(lists: list[Postings], threshold: float) -> list[tuple[int, float]]:
    """All items whose weights in the lists add up to the threshold, by block-max WAND."""
    found, at = [], [0] * len(lists)

    def item(k: int) -> int:
        return lists[k].items[at[k]] if at[k] < len(lists[k].items) else END

    def move(k: int, to: int) -> None:
        """Go to the first posting at or after an item, skipping whole blocks."""
        items, last, block = lists[k].items, lists[k].block_last, at[k] // BLOCK
        while block < len(last) and last[block] < to:
            block += 1
        at[k] = max(at[k], block * BLOCK)
        while at[k] < len(items) and items[at[k]] < to:
            at[k] += 1

    def block_of(k: int, to: int) -> int:
        last, block = lists[k].block_last, at[k] // BLOCK
        while block < len(last) and last[block] < to:
            block += 1
        return block

    order = list(range(len(lists)))
    while True:
        order.sort(key=item)
        most, pivot = 0.0, END
        for n, k in enumerate(order):
            if item(k) == END:
                return found
            most += lists[k].most
            if most >= threshold:
                pivot = item(k)
                break
        if pivot == END:
            return found
        while n + 1 < len(order) and item(order[n + 1]) == pivot:
            n += 1
        blocks = [(k, block_of(k, pivot)) for k in order[:n + 1]]
        in_blocks = sum(lists[k].block_most[b] for k, b in blocks if b < len(lists[k].block_last))
        if in_blocks < threshold:
            # Nothing up to the end of the nearest block, or the next list, can reach it.
            ends = [lists[k].block_last[b] + 1 for k, b in blocks if b < len(lists[k].block_last)]
            after = min([*ends, item(order[n + 1]) if n + 1 < len(order) else END])
            for k in order[:n + 1]:
                move(k, max(after, pivot + 1))
        elif item(order[0]) == pivot:
            score = 0.0
            for k in order[:n + 1]:
                score += lists[k].weights[at[k]]
                at[k] += 1
            if score >= threshold:
                found.append((pivot, score))
        else:
            for k in order[:n + 1]:
                move(k, pivot)


def _share(wanted: np.ndarray, there: np.ndarray) -> float:
    return float(np.isin(wanted, there).mean()) if len(wanted) else 1.0


def _hits(words: np.ndarray, index: Index, threshold: float, overlap: float) -> dict[int, tuple]:
    """The best verified hit of each item in one document's words."""
    runs = run_hashes(words, TERM_WORDS)
    places = np.flatnonzero(index.marks[runs & np.uint64(len(index.marks) - 1)])
    term = np.minimum(np.searchsorted(index.terms, runs[places]), len(index.terms) - 1)
    real = index.terms[term] == runs[places]
    places, term = places[real], term[real]
    best: dict[int, tuple] = {}
    if not len(places):
        return best
    # Passages of twice the longest item, each half over the one before, hold every item whole.
    step = index.passage_words
    halves = np.bincount(places // step, index.most[term], len(words) // step + 2)
    for k in np.flatnonzero(halves[:-1] + halves[1:] >= threshold):
        inside = (places >= k * step) & (places < (k + 2) * step)
        for item, score in search([index.postings[t] for t in np.unique(term[inside])], threshold):
            passage = words[k * step:(k + 2) * step]
            question, answer = _share(index.questions[item], passage), _share(index.answers[item], passage)
            if min(question, answer) >= overlap and score > best.get(item, (0.0,))[0]:
                best[item] = (score, question, answer, int(k) * step)
    return best


def _exact_hits(words: np.ndarray, index: Index) -> dict[int, int]:
    """The first place of each short item, by id, in one document's words."""
    first: dict[int, int] = {}
    for size, (hashes, ids) in index.short.items():
        runs = run_hashes(words, size)
        begin, end = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
        for place in np.flatnonzero(end > begin):
            for item in ids[begin[place]:end[place]].tolist():
                first.setdefault(item, int(place))
    return first


def _searcher(index: Index, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            words, at = word_hashes(batch.column("body"), lower=True)
            ids, prints, rows = batch.column("id").to_pylist(), batch.column("print").to_pylist(), []
            for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                rows += [(ids[k], prints[k], i, 1.0, 1.0, 1.0, place) for i, place in _exact_hits(words[a:b], index).items()]
                if b - a >= TERM_WORDS and index.ids:
                    rows += [(ids[k], prints[k], index.ids[i], *hit) for i, hit in _hits(words[a:b], index, threshold, overlap).items()]
            if rows:
                types = [pa.int64()] * 3 + [pa.float64()] * 3 + [pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 [f.split()[0] for f in HITS.split(", ")])
    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The items with enough words: how many words they have, and their distinct terms."""
    for batch in batches:
        parts = [word_hashes(batch.column(c), lower=True) for c in ("question", "answer")]
        whole = [np.concatenate([h[at[k]:at[k + 1]] for h, at in parts]) for k in range(batch.num_rows)]
        fit = [k for k, w in enumerate(whole) if len(w) >= LEAST_WORDS]
        terms = [np.unique(run_hashes(whole[k], TERM_WORDS)).view(np.int64) for k in fit]
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(fit, pa.int32())), pa.array([len(whole[k]) for k in fit], pa.int64()),
                                          pa.array(terms, pa.list_(pa.int64()))], ["item_id", "words", "terms"])


def _collections(known: DataFrame):
    """A function that gives the ``Collection`` for the items between two ids."""
    items = written(known.mapInArrow(_item_terms, "item_id long, words long, terms array<long>"), "item-terms")
    n, mean, most = items.agg(F.count("*"), F.avg("words"), F.max("words")).first()
    holding = written(items.select(F.explode("terms").alias("term")).groupBy("term").count(), "item-term-counts")

    def of(first: int, last: int) -> Collection:
        own = items.where(F.col("item_id").between(first, last)).select(F.explode("terms").alias("term")).distinct()
        found = holding.join(own, "term", "left_semi").toArrow()
        terms = found.column("term").to_numpy().view(np.uint64)
        order = np.argsort(terms)
        return Collection(n, float(mean or 1.0), int(most or 1), terms[order], found.column("count").to_numpy()[order])

    return of


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Find the benchmark items (item_id, question, answer) that each document contains.

    Returns one row per document and item found: doc_id, text_hash (xxhash64 of the text),
    item_id, score (BM25 as a share of the item's own), question_overlap, answer_overlap
    (shares of their distinct words in the passage; 1 for a missing part) and first_word of
    the best passage. Words are lower-cased (A-Z).

    Null and empty texts hold nothing. Items with fewer than LEAST_WORDS words are found where
    the answer directly follows the question, word for word; without one of the two they are
    not looked for, and neither are items without an id. Items with the same text are all reported; repeated rows give
    repeated results. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("print"),
                        F.coalesce("text", F.lit("")).alias("body"))
    known = items.where("item_id is not null").select(
        F.col("item_id").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")]).distinct()
    found, last, among = [], None, None
    while True:
        rest = known if last is None else known.where(F.struct(*known.columns) > last)
        some = rest.orderBy(*known.columns).limit(INDEX_ITEMS).collect()
        if last is not None and not some:
            break
        if len(some) == INDEX_ITEMS:
            among = among or _collections(known)
        # Weights are those among all items, however many rounds these take.
        index = build_index(*[[r[k] for r in some] for k in range(3)], among(some[0][0], some[-1][0]) if among and some else None)
        found.append(texts.mapInArrow(_searcher(index, threshold, overlap), HITS) if index.ids or index.short
                     else texts.limit(0).mapInArrow(lambda batches: iter(()), HITS))
        if len(some) < INDEX_ITEMS:
            break
        last = F.struct(*[F.lit(some[-1][f.name]).cast(f.dataType).alias(f.name) for f in known.schema])
    return reduce(DataFrame.unionByName, found)


def question_and_answer(items: DataFrame) -> DataFrame:
    """Items given as one text: the last sentence is the answer, what is before it the question."""
    last = r"(?s)^(.*[.?!:])\s+(\S.*)$"
    split = F.col("text").rlike(last)
    return items.select("item_id", F.when(split, F.regexp_extract("text", last, 1)).otherwise(F.col("text")).alias("question"),
                        F.when(split, F.regexp_extract("text", last, 2)).alias("answer"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    leaked = find_leaks(docs, items).select("text_hash").distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["text_hash"], "left_anti")
