"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import work_dir

#: A word is a maximal run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later steps then read the files, so a lost executor costs a reread and not a
    recomputation, and rows that depend on task order keep the values they had.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder for one run's output, not yet made, in the shared folder."""
    return f"{work_dir(spark)}/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as a table in the shared folder and read back.

    Smaller on disk than ``saved``, and later steps read only the columns they need.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(parts: int) -> Column:
    """The fold of a document, from its id alone: crc32 of the id as text, modulo parts."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def per_text(docs: DataFrame, read: Callable[[pa.Array], dict[str, pa.Array]], results: str) -> DataFrame:
    """Add what ``read`` finds in each text, without a shuffle.

    Returns the columns of ``results`` (a DDL string) and ``row``, a struct that holds the
    input row as it was, so that no input column can clash with a result. ``read`` gets the
    texts in pieces of a few MB; a null text reaches it as an empty one.
    """
    from shoplens.llm.words import in_pieces

    found = T.StructType.fromDDL(results)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.coalesce(docs["text"], F.lit("")).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body"):
            out = read(batch.column("body"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *[out[f.name] for f in found]],
                                             ["row", *found.names])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *found]))
