"""Full extraction of the four source tables, cast to their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import run_concurrently, union_labelled
from tillbook.operators.profiling import compute_control_totals, profile_columns
from tillbook.registry import job
from tillbook.schemas import TABLES, Table, Tables, require_columns
from tillbook.sources.parquet import ParquetFolder, read_shop_tables
from tillbook.sources.protocols import TableSource, TableStore
from tillbook.sources.warehouse import Warehouse


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns of ``table`` in schema order. Raise an error if any are missing."""
    require_columns(table.name, table.columns, df.columns)
    return df.select(
        [F.col(name).cast(dtype).alias(name) for name, dtype in table.types.items()]
    )


def extract(source: TableSource) -> dict[str, DataFrame]:
    """Return lazy DataFrames for ``customers``, ``products``, ``orders`` and ``order_items``."""
    return run_concurrently(
        source.spark,
        lambda name: conform_to_schema(source.read(name), TABLES[name]),
        TABLES,
    )


def copy_tables(tables: Tables, target: TableStore) -> None:
    """Write each DataFrame to ``target`` under its table name, overwriting any existing table."""
    run_concurrently(
        target.spark, lambda name: target.replace(name, tables[name]), tables
    )


def copy_missing_tables(tables: Tables, warehouse: Warehouse) -> None:
    """Copy ``tables`` to the warehouse, skipping any that already exist."""
    copy_tables(
        {name: tables[name] for name in tables if not warehouse.exists(name)}, warehouse
    )


def compute_totals_by_table(tables: Tables) -> DataFrame:
    """Return one row of control totals per table."""
    return union_labelled(
        "table_name", {name: compute_control_totals(df) for name, df in tables.items()}
    )


@job
def extract_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy the four tables in full, and return control totals of the copies for reconciliation."""
    warehouse = warehouse or Warehouse.fresh(spark)
    copy_tables(extract(ParquetFolder(spark, data_dir)), warehouse)
    return compute_totals_by_table(extract(warehouse))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column to detect null cities, outlier quantities and skewed keys."""
    tables = read_shop_tables(spark, data_dir)
    return union_labelled(
        "table_name",
        {TABLES[name].shop_name: profile_columns(tables[name]) for name in tables},
    )
