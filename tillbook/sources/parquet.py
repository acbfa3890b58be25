"""Parquet readers for the shop tables, each stored as a file or directory named ``<table>.parquet``."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TABLES, Table, Tables, require_columns

_LOG_SCHEMAS = {table.log_name: table.log_schema for table in TABLES.values()}


@dataclass(frozen=True)
class ParquetFolder:
    """A directory of Parquet source tables."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read the typed table ``shop_<name>``, or the change log called ``name``."""
        if name in _LOG_SCHEMAS:
            return self.read_as(name, _LOG_SCHEMAS[name])
        return self.read_as(TABLES[name].shop_name, TABLES[name].schema)

    def read_as(self, file_name: str, schema: str) -> DataFrame:
        """Read with an explicit schema, raising on missing columns that Spark would otherwise fill with nulls."""
        path = f"{self.data_dir}/{file_name}.parquet"
        df = self.spark.read.schema(schema).parquet(path)
        require_columns(file_name, df.columns, self.spark.read.parquet(path).columns)
        return df


class _LazyTables(Mapping):
    """A mapping that loads each table on first access, so a job lists only the files it reads."""

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._open = cache(read_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(TABLES[name])

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def read_shop_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the typed tables ``shop_customers``, ``shop_products``, ``shop_orders`` and ``shop_order_items``."""
    return _LazyTables(lambda table: ParquetFolder(spark, data_dir).read(table.name))


def read_staged_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the unvalidated staging tables, e.g. ``staged_customers``."""
    return _LazyTables(
        lambda table: ParquetFolder(spark, data_dir).read_as(
            table.staged_name, table.staged_schema
        )
    )


def read_change_logs(spark: SparkSession, data_dir: str) -> Tables:
    """Read each table's change log, e.g. ``customer_changes``."""
    return _LazyTables(
        lambda table: ParquetFolder(spark, data_dir).read(table.log_name)
    )


def read_correction_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the corrections to staged rows, e.g. ``customer_corrections``."""
    source = ParquetFolder(spark, data_dir)
    return _LazyTables(
        lambda table: source.read_as(table.corrections_name, table.corrections_schema)
    )
