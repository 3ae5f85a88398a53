"""The shop's raw tables: declared schemas, checked reads and a lazy bundle.

Every job reads its inputs through :func:`read_table`, which compares the file's
schema with the declared one before any data is touched, so a job whose input
changed shape fails before it writes anything.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("key_ingredient", T.StringType()),
        T.StructField("cost_price", MONEY),
        T.StructField("list_price", MONEY),
        T.StructField("launch_date", T.DateType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("gross_amount", MONEY),
        T.StructField("shipping_fee", MONEY),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("item_total", MONEY),
    ]),
    "product_returns": T.StructType([
        T.StructField("return_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("refund_amount", MONEY),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("helpful_votes", T.IntegerType()),
    ]),
    "order_status_log": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
}


class SchemaMismatch(ValueError):
    """An input file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has the declared columns and types."""
    want = SCHEMAS[name]
    got = [(f.name.lower(), f.dataType) for f in found.fields]
    exp = [(f.name.lower(), f.dataType) for f in want.fields]
    if got != exp:
        raise SchemaMismatch(
            f"{name}: expected {want.simpleString()}, found {found.simpleString()}"
        )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, failing fast on a mismatch.

    Only the Parquet footer is inspected for the check; the scan itself stays lazy,
    so filters and column pruning still reach the reader.
    """
    path = table_path(root, name)
    check_schema(name, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class Shop:
    """The shop's tables under one folder, read lazily and at most once each.

    Plans take a ``Shop`` so tests can hand in DataFrames built in memory through
    :meth:`from_frames` while jobs read Parquet through :meth:`read`.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Shop":
        return cls(spark=spark, root=root)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Shop":
        return cls(spark=spark, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    def check(self, *names: str) -> None:
        """Read (and so schema-check) every named table up front."""
        for name in names:
            self.table(name)

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def returns(self) -> DataFrame:
        return self.table("product_returns")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def status_log(self) -> DataFrame:
        return self.table("order_status_log")
