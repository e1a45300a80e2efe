"""Raw export tables as stored: one Parquet table per name under a root folder.

Every line value is read as text with a declared schema, so a file written
with another physical type never changes how the cleaning rules see it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

EXPORT_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", _S),
    T.StructField("kind", _S),
    T.StructField("department", _S),
    T.StructField("shop", _S),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("header_text", _S),
])


def _line_schema(*text_columns: str) -> T.StructType:
    return T.StructType(
        [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
        + [T.StructField(c, _S) for c in text_columns]
    )


REVENUE_LINE_SCHEMA = _line_schema(
    "date_text", "department", "platform", "sub_platform", "amount", "target")
UNIT_SALE_LINE_SCHEMA = _line_schema(
    "date_text", "platform", "sub_platform", "product", "quantity", "cost")
DAMAGE_LINE_SCHEMA = _line_schema(
    "date_text", "platform", "sub_platform", "product", "quantity")
TRAFFIC_LINE_SCHEMA = _line_schema(
    "date_text", "department", "product", "channel", "visitors", "visitor_value",
    "order_value", "conversion_rate", "amount")

SCHEMAS = {
    "export_file": EXPORT_FILE_SCHEMA,
    "revenue_line": REVENUE_LINE_SCHEMA,
    "unit_sale_line": UNIT_SALE_LINE_SCHEMA,
    "damage_line": DAMAGE_LINE_SCHEMA,
    "traffic_line": TRAFFIC_LINE_SCHEMA,
}

# Which line table holds the lines of each export kind.
LINE_TABLE_OF_KIND = {
    "revenue": "revenue_line",
    "sales": "unit_sale_line",
    "damage": "damage_line",
    "traffic": "traffic_line",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Hash-spread a line scan that has fewer splits than the cluster has cores.

    A large export table has many files and row groups and is left alone; a
    table stored as one row group would otherwise be cleaned by a single task.
    Hashing on (file_id, line_no) puts the copies of a line together, so the
    de-duplication that follows needs no second shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores, "file_id", "line_no")
    return df


def read_table(spark: SparkSession, root: str, name: str, spread_lines: bool = True) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df if name == "export_file" or not spread_lines else spread(df)


class ExportTables:
    """The five raw tables of one export root, read lazily."""

    def __init__(self, spark: SparkSession, root: str, spread_lines: bool = True):
        self.spark = spark
        self.root = root
        self.spread_lines = spread_lines

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.spread_lines)

    def count(self, name: str) -> int:
        """Stored rows of a table, copies included; Parquet files tell them without being read."""
        return read_table(self.spark, self.root, name, spread_lines=False).count()

    @property
    def export_file(self) -> DataFrame:
        return self.table("export_file")

    @property
    def revenue_line(self) -> DataFrame:
        return self.table("revenue_line")

    @property
    def unit_sale_line(self) -> DataFrame:
        return self.table("unit_sale_line")

    @property
    def damage_line(self) -> DataFrame:
        return self.table("damage_line")

    @property
    def traffic_line(self) -> DataFrame:
        return self.table("traffic_line")
