"""Token ids in training order, as binary shards with records of one size.

Texts are tokenised and packed into sequences of one length. A keyed permutation gives
every sequence a global slot, and slots are written in order: shard k holds the slots from
k * SHARD_SEQUENCES on. Since all records have the same size, a reader finds any slot by
arithmetic and can resume anywhere.

The shards are written by Spark's own file writer, so they reach any store that Spark
writes to, and a task that is run again leaves no half-written or double files.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import written
from shoplens.llm.permutation import permuted

#: Tokens of a sequence, and sequences of a shard.
LENGTH, SHARD_SEQUENCES = 2048, 4096
#: Every record ends with this separator; it is a whole id, so records stay aligned.
SEPARATOR = "\0\0"
#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the tokeniser sees it. No token crosses the edge of one of these pieces.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: Pieces whose ids a task remembers at most.
REMEMBERED = 400_000

PACKED = "part int, number long, n_tokens int, doc_ids array<long>, ids binary"


class PieceIds(dict):
    """The ids of each piece of text as bytes, two an id; encoded when first met."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        super().__init__()
        self.encode = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids = np.array(self.encode(piece), "<u2").tobytes()
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(ranks: dict[bytes, int], length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([len(ranks)], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, squeeze = PieceIds(ranks), zstandard.ZstdCompressor(3).compress
        part, number, size = TaskContext.get().partitionId(), 0, 2 * length
        rest, inside = b"", []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            types = (pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              ["part", "number", "n_tokens", "doc_ids", "ids"])

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("body").to_pylist(), strict=True):
                ids = pieces.of(text)
                if not ids:
                    continue
                rest, inside = rest + ids + end, [*inside, doc_id]
                at = 0
                while len(rest) - at >= size:
                    rows.append((part, number, length, inside, squeeze(rest[at:at + size])))
                    number, at = number + 1, at + size
                    inside = [doc_id] if at < len(rest) else []
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
                rest = rest[at:]
        if rest:
            rows.append((part, number, len(rest) // 2, inside, squeeze(rest + end * (length - len(rest) // 2))))
        if rows:
            yield batch_of(rows)

    return run


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the ids. They travel as a string column, which the text writer copies byte by byte."""
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for a in range(0, batch.num_rows, 500):
            some = batch.slice(a, 500)
            ids = [expand(x) for x in some.column("ids").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            raw = pa.StringArray.from_buffers(len(ids), pa.py_buffer(ends), pa.py_buffer(b"".join(ids)))
            yield pa.RecordBatch.from_arrays([some.column("shard"), some.column("slot"), raw], ["shard", "slot", "record"])


def write_in_training_order(docs: DataFrame, folder: str, ranks: dict[bytes, int], key: int = 1,
                            length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Tokenise all texts and write them to ``folder`` as shards in a pseudorandom order.

    Documents are joined, each followed by the id after the vocabulary's last, and cut
    into sequences of ``length`` ids; the last sequence of a partition is filled up with
    that id. ``folder/shard=k`` holds one file of records, each ``length`` little-endian
    16-bit ids and SEPARATOR. ``key`` chooses the order.

    Returns one row per sequence: slot, shard, byte_offset in the shard's file, n_tokens
    (without filling) and doc_ids, the documents with tokens in it. Null and empty texts
    have no tokens and are in no sequence; a null doc_id is listed as null; repeated rows
    are written as often as they come. Without any token nothing is written and the result
    is empty. Columns other than doc_id and text are ignored.
    """
    if len(ranks) >= 2**16:
        raise ValueError("ids above 16 bits do not fit the records")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("body"))
    packed = written(rows.mapInArrow(_pack(ranks, length), PACKED), "sequences")

    # One row per partition of the packing, so this window and the broadcast stay small.
    sizes = packed.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = packed.count()
    place = F.pandas_udf(lambda index: pd.Series(permuted(index.to_numpy(), total, key)), "long")
    slot = place(F.col("start") + F.col("number"))
    placed = (packed.join(F.broadcast(starts), "part").withColumn("slot", slot)
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences)))
    if total:
        (placed.select("shard", "slot", "ids").repartitionByRange("shard")
         .mapInArrow(_records, "shard long, slot long, record string")
         .sortWithinPartitions("shard", "slot").select("shard", "record")
         .write.partitionBy("shard").option("lineSep", SEPARATOR).text(folder))
    stride = 2 * length + len(SEPARATOR)
    return placed.select("slot", "shard", (F.col("slot") % shard_sequences * stride).alias("byte_offset"),
                         "n_tokens", "doc_ids")


def read_from(spark: SparkSession, folder: str, slot: int = 0, length: int = LENGTH,
              shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The sequences from a slot on, as (slot, ids); earlier shards are not opened."""
    stride = 2 * length + len(SEPARATOR)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                ids = np.frombuffer(content.as_buffer(), "<u2").reshape(-1, stride // 2)[:, :length].astype(np.int32)
                slots = pa.array(np.arange(len(ids)) + shard * shard_sequences)
                ends = pa.array(np.arange(len(ids) + 1) * length, pa.int32())
                yield pa.RecordBatch.from_arrays([slots, pa.ListArray.from_arrays(ends, pa.array(ids.ravel()))],
                                                 ["slot", "ids"])

    shards = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= slot // shard_sequences)
    return (shards.select(F.col("shard").cast("long"), "content").mapInArrow(run, "slot long, ids array<int>")
            .where(F.col("slot") >= slot))
