"""Helpers for creating DataFrames and combining them without a join."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_key(*dfs: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames into one row per key, or a single row if no key is given.

    Rows that share a key within one DataFrame are assumed to be duplicates.
    """
    combined = union_by_name(dfs)
    return combined.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in key)
    )


def single_row_df(
    spark: SparkSession, values: Mapping[str, object], schema: str
) -> DataFrame:
    """Create a single-row DataFrame from literals. Unlike `createDataFrame`, this needs no Python worker."""
    literals = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
    return literals.to(StructType.fromDDL(schema))


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).limit(0).drop("id").to(StructType.fromDDL(schema))
