"""Protocols for the summary job's sources and sinks."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class TableSource(Protocol):
    """A source that reads tables by name: a ``ParquetFolder``, a ``Warehouse`` or a ``Database``."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class TableStore(TableSource, Protocol):
    """A source that also supports writes: a ``Warehouse`` or a ``Database``."""

    def replace(self, name: str, df: DataFrame) -> None: ...
