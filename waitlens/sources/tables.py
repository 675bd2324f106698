"""Readers for a directory of input tables, each a Parquet file or dataset named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waitlens.schemas import TABLES


@dataclass(frozen=True)
class Dimensions:
    """The four manually maintained dimension tables used for data cleaning."""

    parks: DataFrame
    rides: DataFrame
    aliases: DataFrame
    calendar: DataFrame


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in `schemas.TABLES` from `folder`: `tables["parks"]` returns a DataFrame."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that processes each file once."""
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return stream_parquet(
            self.spark, f"{self.folder}/{{{name}}}.parquet", name, files_per_batch
        )

    def dimensions(self) -> Dimensions:
        """Read the parks, rides, alias rules and operating calendar."""
        return Dimensions(
            self["parks"], self["rides"], self["ride_aliases"], self["park_calendar"]
        )


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of `table_name`."""
    return spark.read.schema(TABLES[table_name]).parquet(path)


def stream_parquet(
    spark: SparkSession,
    landing_path: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in `landing_path`, using the schema of `table_name`."""
    reader = spark.readStream.schema(TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)
