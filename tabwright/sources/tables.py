"""Read and write tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.columns import require_columns
from tabwright.runtime import tune_session
from tabwright.sources.csv import read_csv
from tabwright.sources.files import require_safe_to_overwrite


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, or CSV if the path has a CSV extension, selecting the schema's columns.

    A missing column raises an error, whereas Spark would fill it with nulls. Numeric columns stored
    as a different numeric type are cast to the declared type.
    """
    tune_session(spark)
    if path.rstrip("/").endswith((".csv", ".csv.gz")):
        return read_csv(spark, path, schema)
    df = spark.read.parquet(path)
    if schema is None or schema == df.schema:
        return df
    require_columns(df, schema.names, path)
    return df.to(schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and return the written table."""
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
