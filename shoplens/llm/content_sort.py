"""Exact duplicates by sorting the texts themselves.

Sampled splitters range-partition the rows by text, each partition is sorted (spilling
to disk where it must), and equal texts are then neighbours. One pass over the sorted
rows compares each text with the one before it. The document id is the last part of
the sort key, so a text with very many copies is spread over several partitions; the
runs at partition edges are joined by digest afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved

RUNS = "doc_id long, digest binary, keep long, copies long, first boolean, edge boolean, part int"
_FIELDS = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("keep", pa.int64()),
                     ("copies", pa.int64()), ("first", pa.bool_()), ("edge", pa.bool_()), ("part", pa.int32())])


def _label_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label sorted rows with the run of equal texts they belong to.

    ``same_hash`` holds the runs (text, ids) whose texts share the current hash. It is
    written out when the hash changes; the first and the last such group of a partition
    may go on in a neighbouring partition and are marked as edges.
    """
    part = TaskContext.get().partitionId()
    rows: list[tuple] = []
    same_hash: list[tuple[bytes, list[int]]] = []
    current, at_start = None, True

    def close(edge: bool) -> None:
        for text, ids in same_hash:
            digest = sha256(text).digest()
            rows.extend((i, digest, ids[0], len(ids), k == 0, edge, part) for k, i in enumerate(ids))
        same_hash.clear()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS, strict=True)], schema=_FIELDS)
        rows.clear()
        return out

    for batch in batches:
        texts = batch.column("body").cast(pa.binary()).to_pylist()
        for i, h, text in zip(batch.column("id").to_pylist(), batch.column("hash").to_pylist(), texts, strict=True):
            if h != current and same_hash:
                close(at_start)
                at_start = False
            current = h
            if same_hash and same_hash[-1][0] == text:
                same_hash[-1][1].append(i)
            else:
                same_hash.append((text, [i]))
        if len(rows) >= 10_000:
            yield flush()
    close(True)
    if rows:
        yield flush()


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents with identical texts and choose the one that stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept and text_sha256
    (lowercase hex of the UTF-8 text). ``keep`` is "smallest" or "largest" and says
    which doc_id of a group stays.

    A null text counts as empty. A null doc_id stays only if its whole group has none.
    Of rows that repeat the id that stays, exactly one is kept. An empty table gives an
    empty result; columns other than doc_id and text are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    largest = keep == "largest"
    by_id = F.desc_nulls_last if largest else F.asc_nulls_last
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.select("id", "body", F.substring("body", 1, 32).alias("head"), F.xxhash64("body").alias("hash"))
    in_order = (rows.repartitionByRange("head", "hash", by_id("id"))
                .sortWithinPartitions("head", "hash", "body", by_id("id")))
    runs = saved(in_order.select("id", "hash", "body").mapInArrow(_label_runs, RUNS))

    # At most a few runs touch the edges of a partition, whatever their length.
    best = F.struct(F.col("keep").isNotNull() == F.lit(largest), "keep",
                    (-F.col("part") if largest else F.col("part")).alias("part"))
    joined = (runs.where(F.col("edge") & F.col("first"))
              .groupBy(F.col("digest").alias("edge_digest"))
              .agg((F.max if largest else F.min)(best).alias("best"), F.sum("copies").alias("total")))
    whole = runs.join(joined, F.col("edge") & (F.col("digest") == F.col("edge_digest")), "left")
    in_owner = F.col("best").isNull() | (F.abs("best.part") == F.col("part"))
    keep_id = F.when(F.col("best").isNull(), F.col("keep")).otherwise(F.col("best.keep"))
    return whole.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("total", "copies").alias("group_size"),
        (F.col("first") & in_owner & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
