"""Bulk sync of the stored tables with a relational database over JDBC.

Nested columns (maps, arrays, structs) travel as JSON text and are parsed
back on read. Writes are batched per partition; reads are split over a
numeric column into parallel range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NESTED = (T.ArrayType, T.MapType, T.StructType)


def flatten_for_jdbc(df: DataFrame) -> DataFrame:
    """Nested columns as JSON strings; scalar columns unchanged."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, NESTED) else F.col(f.name)
        for f in df.schema.fields])


def restore_from_jdbc(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse JSON columns back into the declared nested types."""
    return df.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, NESTED)
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "errorifexists", batch_size: int = 10_000) -> None:
    (flatten_for_jdbc(df).write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               schema: T.StructType, partition_column: str | None = None,
               lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Read a table back, in ``partitions`` parallel range queries over
    ``partition_column`` when one is given."""
    if partition_column:
        raw = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                              upperBound=upper, numPartitions=partitions, properties=properties)
    else:
        raw = spark.read.jdbc(url, table, properties=properties)
    return restore_from_jdbc(raw, schema)
