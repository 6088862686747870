"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.settings import scratch_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    executors are lost.
    """
    spark = df.sparkSession
    path = scratch_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with columns ``used``, and all others together in ``others``, where no column that an operator adds can replace them."""
    others = [c for c in docs.columns if c not in used]
    # A struct needs at least one field.
    return docs.select(F.struct(*(others or [F.lit(True).alias("none")])).alias("others"), *used)


def brought_back(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`set_aside` has given, in their order."""
    return rows.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns])
