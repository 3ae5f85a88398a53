"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature holds CHUNKS * SYMBOLS small MinHash values. Two signatures that differ in
fewer than 2 * CHUNKS values have, by the pigeonhole principle, a chunk with at most one
difference. Each chunk is therefore indexed once for every value that may be left out,
and documents meet wherever all other values of a chunk agree. A pair at the least
similarity misses every chunk with a chance below 1 in 10,000. Every link is then
confirmed on the full sets of shingles.

Documents with the same set are one node. Within a bucket, all are compared with one hub,
the member that meets most others. Two members that this leaves apart are compared by the
shingles in which each differs from the hub, which are few and give the exact similarity
of the two sets. Whole texts thus travel once for each hub and not for each pair, large
groups of copies do not give a row for each pair, and yet no similar pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved, written
from shoplens.llm.components import components
from shoplens.llm.words import in_pieces, mix, run_hashes, word_hashes

CHUNKS, SYMBOLS, SYMBOL_BITS = 9, 6, 16
#: Documents that are compared with the same one in one go; more are dealt over several tasks.
SHARE = 200
#: Documents, and differences from the hub, that one task holds of a group at a time.
BLOCK, BLOCK_SHINGLES = 1000, 1 << 20

_random = np.random.default_rng(7)
_FACTOR = _random.integers(0, 2**63, CHUNKS * SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 2**63, CHUNKS * SYMBOLS, dtype=np.uint64)


def _shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the hashes of its distinct shingles, sorted; fewer words than a shingle count as one."""
    words, first = word_hashes(texts, lower=True)
    runs = run_hashes(words, size)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(run_hashes(words[a:b], int(b - a)) + np.uint64(b - a) if b > a else words[:0])
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set its CHUNKS * SYMBOLS small MinHash values."""
    at = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    least = np.empty((len(sets), CHUNKS * SYMBOLS), np.uint64)
    for k in range(CHUNKS * SYMBOLS):
        least[:, k] = np.minimum.reduceat(values * _FACTOR[k] + _SHIFT[k], at)
    return (mix(least) & np.uint64(2**SYMBOL_BITS - 1)).astype("<u2")


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature one key for every value that may be left out of its chunk."""
    place = np.arange(CHUNKS * SYMBOLS, dtype=np.uint64) << np.uint64(32)
    symbols = mix(signatures.astype(np.uint64) + place).reshape(-1, CHUNKS, SYMBOLS)
    left_out = symbols.sum(axis=2, keepdims=True, dtype=np.uint64) - symbols
    return mix(left_out + _FACTOR.reshape(1, CHUNKS, SYMBOLS)).reshape(len(signatures), -1)


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            sets = _shingles(batch.column("body"), size)
            full = [s for s in sets if len(s)]
            signatures = iter(_signatures(full) if full else ())
            prints = [int(s.sum(dtype=np.uint64)) ^ len(s) for s in sets], [int(mix(s).sum(dtype=np.uint64)) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                *[pa.array(np.array(p, np.uint64).view(np.int64)) for p in prints],
                pa.array([next(signatures).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["id", "n", "print1", "print2", "signature"])
    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key of each signature."""
    for batch in batches:
        for a in range(0, batch.num_rows, 2000):
            ids, sizes, signatures = batch.slice(a, 2000).columns
            keys = _keys(np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(len(ids), -1))
            of = pa.array(np.repeat(np.arange(len(ids)), keys.shape[1]))
            yield pa.RecordBatch.from_arrays([ids.take(of), sizes.take(of), pa.array(keys.ravel().view(np.int64))], ["id", "size", "key"])


def _compare(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How the texts that follow a hub differ from it; only one hub's set is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_set, before = None, None
        for batch in in_pieces(batches, "body"):
            out = []
            for hub, member, one in zip(batch.column("hub").to_pylist(), batch.column("id").to_pylist(),
                                        _shingles(batch.column("body"), size), strict=True):
                if hub == member:
                    hub_set = one
                elif (hub, member) != before:  # rows may repeat
                    out.append((hub, member, len(hub_set), len(one), np.setxor1d(one, hub_set, assume_unique=True)))
                before = hub, member
            if out:
                *numbers, found = zip(*out, strict=True)
                at = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(x, pa.int64()) for x in numbers], pa.ListArray.from_arrays(at, pa.array(np.concatenate(found).view(np.int64)))],
                    ["hub", "id", "hub_size", "size", "differences"])
    return run


def _compared(pairs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """Each pair (hub, id) with the sizes of both sets and the shingles that only one of them has."""
    shares = pairs.groupBy("hub").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    members = pairs.join(shares, "hub").select("hub", F.pmod(F.xxhash64("id"), "shares").cast("int").alias("share"), "id")
    hubs = shares.select("hub", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("hub").alias("id"))
    texts = (rows.join(members.union(hubs), "id").repartition("hub", "share")
             .sortWithinPartitions("hub", "share", F.col("id") != F.col("hub"), "id"))
    return written(texts.select("hub", "id", "body").mapInArrow(
        _compare(size), "hub long, id long, hub_size long, size long, differences array<long>"), "compared")


def _link_blocks(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the components of one or two blocks of a hub's group, no more than join them.

    Two sets share as many shingles as each shares with the hub, less the hub's size, plus
    the differences from the hub that they have in common.
    """
    def run(group: pa.Table) -> pa.Table:
        ids, part, size, hub_size = (group.column(c).to_numpy() for c in ("id", "part", "size", "hub_size"))
        found = group.column("differences").combine_chunks()
        at = np.cumsum([0, *found.value_lengths().to_numpy()])
        _, shingle = np.unique(found.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), np.diff(at))[np.argsort(shingle, kind="stable")]
        count = np.bincount(shingle, minlength=1)
        begin = np.cumsum(count) - count
        with_hub = (size + hub_size - np.diff(at)) // 2
        part, links = part.copy(), []
        component = np.unique(part, return_inverse=True)[1]
        # Each pair of different components has a member outside the largest one.
        for k in np.flatnonzero(component != np.bincount(component).argmax()):
            mine = shingle[at[k]:at[k + 1]]
            many = count[mine]
            places = np.arange(many.sum()) + np.repeat(begin[mine] - np.cumsum(many) + many, many)
            common = with_hub + with_hub[k] - hub_size + np.bincount(owner[places], minlength=len(ids))
            similar = ((100 + percent) * common >= percent * (size + size[k])) & (part != part[k])
            for other in np.flatnonzero(similar):
                if part[other] != part[k]:
                    links.append((ids[k], ids[other]))
                    part[part == part[other]] = part[k]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _links_left(compared: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of the same hub's group that are still in different components."""
    members = compared.join(grouped, "id", "left").withColumn("part", F.coalesce("component", "id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.size("differences")) / BLOCK_SHINGLES)).cast("int")
    mixed = (members.groupBy("hub").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.greatest(blocks, F.lit(1)).alias("blocks"))
             .where("low < high").select("hub", "blocks"))
    dealt = (members.join(mixed, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cells = dealt.select("hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "id", "part", "size", "hub_size", "differences")
    return cells.groupBy("hub", "low", "high").applyInArrow(_link_blocks(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Words are lower-cased (A-Z). Two documents are linked when their sets share at least
    ``percent`` per cent of their union. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept (the
    document is that one).

    A text with fewer words than a shingle counts as one shingle; a null text or one
    without words has an empty set and is linked with nothing. doc_id must not repeat
    among different texts; rows without a doc_id are left apart, each its own group with
    a null component_id, and kept. Columns other than doc_id and text are ignored.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("body"))
    signed = written(named.mapInArrow(_sign(shingle_words), "id long, n long, print1 long, print2 long, signature binary"), "signatures")
    filled = signed.where("n > 0 and id is not null")
    node = ["print1", "print2", "n"]
    nodes = written(filled.groupBy(*node).agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "nodes")
    buckets = nodes.select("id", F.col("n").cast("int").alias("size"), "signature").mapInArrow(_index, "id long, size int, key long")
    # Most keys belong to one document; only the others are shuffled again.
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = written(buckets.join(shared, "key"), "buckets")
    meets = buckets.groupBy("id").agg(F.sum("members").alias("meets"))
    hubs = (buckets.join(meets, "id").groupBy("key")
            .agg(F.max(F.struct("meets", "id")).alias("hub")).select("key", F.col("hub.id").alias("hub")))
    pairs = saved(buckets.join(hubs, "key").where("id <> hub").select("hub", "id").distinct())

    compared = _compared(pairs, named, shingle_words)
    common = (F.col("size") + F.col("hub_size") - F.size("differences")) / 2
    links = saved(compared.where((100 + percent) * common >= percent * (F.col("size") + F.col("hub_size")))
                  .select(F.col("hub").alias("a"), F.col("id").alias("b")))
    more = _links_left(compared, components(links), percent)
    grouped = components(links.union(more))

    named_nodes = (nodes.select(*node, "id").join(grouped, "id", "left")
                   .select(*node, F.coalesce("component", "id").alias("component")))
    whole = signed.select("id", *node).join(named_nodes, node, "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return whole.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
