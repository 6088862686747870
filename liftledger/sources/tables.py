"""Typed reads of the tables handed over as one Parquet file (or folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftledger import schemas


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` against the table's fixed schema."""
    return spark.read.schema(schemas.SCHEMAS[table]).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


class InputTables:
    """Lazily read input tables of one folder; each property is a fresh scan plan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @property
    def sessions(self) -> DataFrame:
        return self.table("sessions")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def visits(self) -> DataFrame:
        return self.table("visits")

    @property
    def campaign_plans(self) -> DataFrame:
        return self.table("campaign_plans")

    @property
    def channels(self) -> DataFrame:
        return self.table("channels")

    @property
    def products(self) -> DataFrame:
        return self.table("products")
