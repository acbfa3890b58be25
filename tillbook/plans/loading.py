"""Load staged rows into typed tables, enforcing all declared constraints.

Unlike a database, which aborts on the first invalid row, this loader assigns each row an ``outcome``,
loads the valid rows, and quarantines the rest with their raw values in ``<table>_rejects``.
"""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn, materialize_columnar
from tillbook.functions.conversions import cast_staged_value
from tillbook.functions.measures import any_of, first_matching_label
from tillbook.operators.constraints import later_holders
from tillbook.operators.frames import run_concurrently, union_all, union_labelled
from tillbook.operators.joins import get_distinct_keys, split_by_bloom_filter
from tillbook.operators.ordering import fill_missing_ids
from tillbook.plans.etl import Outputs, run_etl
from tillbook.plans.extraction import copy_tables
from tillbook.registry import job
from tillbook.schemas import (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    TABLES,
    Field,
    Table,
    Tables,
)
from tillbook.sources.parquet import read_staged_tables
from tillbook.sources.warehouse import Warehouse

LOADED = "loaded"

_BEFORE_ANY_ROW = -(2**63)


def rejects_table_name(table: Table) -> str:
    return f"{table.name}_rejects"


def get_parent_keys(table: Table, source_tables: Tables) -> Tables:
    """Return the deduplicated keys of each table that ``table`` references, for parents that may have duplicate ids."""
    return {
        field.parent.name: get_distinct_keys(
            source_tables[field.parent.name], field.name
        )
        for field in table.foreign_keys
    }


def _raw_value(field: Field) -> Column:
    """Return the original staged value. Only fields that are cast to another type have a copy in ``raw``."""
    return F.col(field.name if field.type == field.staged_type else f"raw.{field.name}")


def _is_invalid(field: Field) -> Column:
    """Return whether a non-null staged value fails to parse or violates its value rule."""
    value = F.col(field.name)
    invalid = value.isNull()
    if field.positive:
        invalid |= value <= 0
    if field.allowed:
        invalid |= ~value.isin(*field.allowed)
    return _raw_value(field).isNotNull() & invalid


def validate_rows(staged: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Cast staged rows, keep the original values in ``raw``, and record each row's first failed check in ``reason``.

    Checks apply in order: ``missing``, ``bad_<value>``, ``too_long`` and ``unknown_<parent>``. ``reason`` is null for
    valid rows. Rows are validated independently, so ``staged`` may be a stream. ``parents`` must have unique ids.
    """
    rows = staged.select(
        "row_id",
        "batch_id",
        table.key,
        *(
            cast_staged_value(staged[field.name], field.type).alias(field.name)
            for field in table.fields
        ),
        F.struct(
            *(
                staged[field.name]
                for field in table.fields
                if field.type != field.staged_type
            )
        ).alias("raw"),
    )
    columns = rows.columns
    violations = {
        "missing": any_of(
            _raw_value(field).isNull() for field in table.fields if field.required
        ),
        **{
            f"bad_{field.noun}": _is_invalid(field)
            for field in table.fields
            if field.has_value_rule
        },
        "too_long": any_of(
            F.char_length(name) > limit for name, limit in table.length_limits.items()
        ),
    }
    for field in table.foreign_keys:
        match_flag = f"_known_{field.parent.entity}"
        rows = rows.join(
            parents[field.parent.name].select(
                field.name, F.lit(True).alias(match_flag)
            ),
            field.name,
            "left",
        )
        violations[f"unknown_{field.parent.entity}"] = F.col(match_flag).isNull()
    return rows.select(*columns, first_matching_label(violations).alias("reason"))


def find_duplicate_rows(
    valid_rows: DataFrame,
    unique: Mapping[str, str],
    existing: DataFrame | None,
    store: CheckpointFn,
) -> DataFrame:
    """Return the ``row_id`` and reason (``repeat``) of rows that duplicate a value in an existing or earlier row.

    ``unique`` maps each unique column to its label in the reason. Columns are checked in order, and a row
    rejected by one check is excluded from later checks.
    """
    duplicate_dfs = []
    for column, label in unique.items():
        candidates = valid_rows.select("row_id", column)
        if existing is not None:
            possible_matches, _ = split_by_bloom_filter(existing, valid_rows, column)
            candidates = candidates.union(
                possible_matches.select(F.lit(_BEFORE_ANY_ROW), column)
            )
        duplicates = later_holders(candidates, [column], "row_id", "_first")
        duplicate_dfs.append(
            store(
                duplicates.select("row_id", F.lit(f"duplicate_{label}").alias("repeat"))
            )
        )
        valid_rows = valid_rows.join(duplicate_dfs[-1], "row_id", "left_anti")
    return union_all(duplicate_dfs)


def assign_load_outcomes(
    staged: DataFrame,
    table: Table,
    parents: Tables,
    existing: DataFrame | None = None,
    store: CheckpointFn = materialize_columnar,
) -> DataFrame:
    """Assign each staged row an ``outcome``: its first failed check, or ``loaded``. Every row must already have an id.

    Among valid rows that share an id or a unique value, the ``existing`` row is kept if there is one, otherwise
    the earliest. The rest are marked ``duplicate_id`` or ``duplicate_<value>``.
    """
    rows = store(validate_rows(staged, table, parents))
    duplicates = find_duplicate_rows(
        rows.filter(F.col("reason").isNull()),
        {table.key: "id", **table.unique_nouns},
        existing,
        store,
    )
    outcome = F.coalesce("reason", "repeat", F.lit(LOADED))
    return (
        rows.join(duplicates, "row_id", "left")
        .withColumn("outcome", outcome)
        .drop("reason", "repeat")
    )


def get_loaded_rows(outcomes: DataFrame, table: Table) -> DataFrame:
    return outcomes.filter(F.col("outcome") == LOADED).select(table.columns)


def get_rejected_rows(outcomes: DataFrame, table: Table) -> DataFrame:
    """Return rejected rows with their original staged values, their id (possibly generated) and their ``outcome``."""
    rejected = outcomes.filter(F.col("outcome") != LOADED)
    return rejected.select(
        "row_id", "batch_id", table.key, *map(_raw_value, table.fields), "outcome"
    )


def load_with_parents(table: Table, staged: Tables, warehouse: Warehouse) -> Tables:
    """Run a full load of a table, loading its parents first. Return the staged row outcomes for each table."""

    def prepare_input(input_table: Table) -> Tables:
        if input_table is table:
            return {
                table.name: fill_missing_ids(staged[table.name], table.key, ["row_id"])
            }
        return load_with_parents(input_table, staged, warehouse)

    parents = [field.parent for field in table.foreign_keys]
    prepared = ChainMap(
        *run_concurrently(warehouse.spark, prepare_input, [table, *parents]).values()
    )
    rows = assign_load_outcomes(
        prepared[table.name],
        table,
        {parent.name: warehouse.read(parent.name) for parent in parents},
    )
    copy_tables(
        {
            table.name: get_loaded_rows(rows, table),
            rejects_table_name(table): get_rejected_rows(rows, table),
        },
        warehouse,
    )
    return {**prepared, table.name: rows.select("row_id", *table.columns, "outcome")}


def load_table(table: Table, staged: Tables, warehouse: Warehouse) -> DataFrame:
    """Run a full load of a table, loading its parents first, and return the outcomes of its staged rows."""
    return load_with_parents(table, staged, warehouse)[table.name]


def load_shop(staged: Tables, warehouse: Warehouse) -> Tables:
    """Create and load the four typed tables, and return the outcomes. A rerun overwrites their rows."""
    for table in TABLES.values():
        warehouse.create(table.name, table.schema)
    outcomes = load_with_parents(ORDER_ITEMS, staged, warehouse)
    missing_tables = sorted(set(TABLES) - set(warehouse.tables()))
    if missing_tables:
        raise RuntimeError(
            f"The catalog doesn't list {', '.join(missing_tables)} after loading"
        )
    return outcomes


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count and id range per table and outcome, computed from the persisted rows."""

    def read_outcomes(table: Table) -> DataFrame:
        loaded = warehouse.read(table.name).select(
            table.key, F.lit(LOADED).alias("outcome")
        )
        rejected = warehouse.read(rejects_table_name(table)).select(
            table.key, "outcome"
        )
        return loaded.unionByName(rejected).withColumnRenamed(table.key, "id")

    rows = union_labelled(
        "table_name", {name: read_outcomes(table) for name, table in TABLES.items()}
    )
    return rows.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


@job
def load_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged customers, rejecting missing values, invalid dates, overlong strings and duplicate ids or emails."""
    return load_table(
        CUSTOMERS,
        read_staged_tables(spark, data_dir),
        warehouse or Warehouse.fresh(spark),
    )


@job
def load_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged products, rejecting missing values, invalid prices, overlong strings and duplicate ids."""
    return load_table(
        PRODUCTS,
        read_staged_tables(spark, data_dir),
        warehouse or Warehouse.fresh(spark),
    )


@job
def load_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged orders, rejecting invalid dates and statuses, duplicate ids and foreign key violations."""
    return load_table(
        ORDERS, read_staged_tables(spark, data_dir), warehouse or Warehouse.fresh(spark)
    )


@job
def load_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged order lines, rejecting invalid quantities, duplicate ids and foreign key violations."""
    return load_table(
        ORDER_ITEMS,
        read_staged_tables(spark, data_dir),
        warehouse or Warehouse.fresh(spark),
    )


@job
def load_all_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and load all four tables, and report staged row counts by table and outcome."""
    warehouse = warehouse or Warehouse.fresh(spark)
    load_shop(read_staged_tables(spark, data_dir), warehouse)
    return build_load_report(warehouse)


@job
def load_then_summarize(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the pipeline from raw staged rows to the published summary: load, summarize, validate and write."""
    warehouse = warehouse or Warehouse.fresh(spark)
    load_shop(read_staged_tables(spark, data_dir), warehouse)
    outputs = Outputs.inside(warehouse)
    run_etl(warehouse, outputs)
    return warehouse.read(outputs.table)
