"""Intermediate tables of multi-step operators, in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from usagelens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps read the files instead of repeating the work, and go on when an executor
    is lost.  Column types and names are those of ``df``.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
