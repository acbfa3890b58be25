"""Incremental loads into populated tables: new deliveries, corrected rejects and retried orphan rows.

Existing rows are never updated and take precedence in every conflict. Validation outcomes are written to
``<table>_pending`` first, as a write-ahead log, so the next run can complete an interrupted one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar, scratch_tables
from tillbook.operators.frames import run_concurrently, union_all, union_labelled
from tillbook.operators.joins import anti_join, split_by_bloom_filter
from tillbook.operators.ordering import fill_missing_ids, get_max_id
from tillbook.plans.extraction import copy_missing_tables
from tillbook.plans.loading import (
    LOADED,
    load_shop,
    get_loaded_rows,
    get_rejected_rows,
    rejects_table_name,
    assign_load_outcomes,
)
from tillbook.registry import job
from tillbook.schemas import (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    TABLES,
    Table,
    Tables,
)
from tillbook.sources.parquet import (
    read_correction_tables,
    read_shop_tables,
    read_staged_tables,
)
from tillbook.sources.warehouse import Warehouse

# Tables in the same stage have no foreign keys to each other, so they are loaded concurrently.
_LOAD_STAGES = [(CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,)]
_ALL_TYPES = {
    column: dtype for table in TABLES.values() for column, dtype in table.types.items()
}


def load_audit_table_name(table: Table) -> str:
    """Return the name of the audit table that records each row's outcome per delivery run."""
    return f"{table.name}_offers"


def load_delivery(staged: Tables, warehouse: Warehouse, run_no: int) -> None:
    """Append a delivery to the warehouse tables, enforcing all constraints and loading parent tables first.

    Orphan rows rejected by an earlier run are retried. Missing ids are generated above the highest id stored
    or received so far. Previously processed ``row_id`` values are skipped, so reruns are idempotent.
    """

    def load_table(table: Table) -> None:
        _initialize_and_recover(table, warehouse)
        rejects = warehouse.read(rejects_table_name(table))
        audit_log = warehouse.read(load_audit_table_name(table))
        processed = union_all(
            df.select("row_id", table.key) for df in (rejects, audit_log)
        )
        new_rows = anti_join(staged[table.name], processed, "row_id")
        ids = union_all(
            df.select(table.key)
            for df in (warehouse.read(table.name), processed, new_rows)
        )
        rows_with_ids = fill_missing_ids(
            new_rows, table.key, ["row_id"], get_max_id(ids, table.key)
        )
        orphans = anti_join(
            rejects.filter(_is_missing_parent()),
            audit_log.filter(F.col("run_no") >= run_no),
            "row_id",
        )
        _validate_and_load(
            rows_with_ids.unionByName(orphans.drop("outcome")), table, warehouse, run_no
        )
        _apply_pending(table, warehouse)

    for stage in _LOAD_STAGES:
        run_concurrently(warehouse.spark, load_table, stage)


def reload_rejects(corrections: Tables, warehouse: Warehouse) -> Tables:
    """Retry rejected rows that have a correction or were missing a parent, loading parent tables first.

    The latest correction overwrites all values in its row, except that a null id keeps the original id. Returns,
    per table, each retried row's ``row_id``, id, new ``outcome`` and ``corrected`` flag.
    """

    def reload_table(table: Table) -> DataFrame:
        _initialize_and_recover(table, warehouse)
        correction_agg = F.max_by(F.struct(*table.columns), "correction_id").alias(
            "fix"
        )
        latest_corrections = (
            corrections[table.name].groupBy("row_id").agg(correction_agg)
        )
        is_corrected = F.col("fix").isNotNull()
        retry_rows = (
            warehouse.read(rejects_table_name(table))
            .join(latest_corrections, "row_id", "left")
            .filter(is_corrected | _is_missing_parent())
        )
        values = {
            f.name: F.when(is_corrected, F.col("fix")[f.name]).otherwise(F.col(f.name))
            for f in table.fields
        }
        _validate_and_load(
            retry_rows.withColumns(
                {table.key: F.coalesce(F.col("fix")[table.key], table.key), **values}
            ),
            table,
            warehouse,
        )
        validated = warehouse.read(_pending_table_name(table)).join(
            latest_corrections, "row_id", "left"
        )
        outcomes = materialize_columnar(
            validated.select(
                "row_id", table.key, "outcome", is_corrected.alias("corrected")
            )
        )
        _apply_pending(table, warehouse)
        return outcomes

    stage_results = [
        run_concurrently(warehouse.spark, reload_table, stage) for stage in _LOAD_STAGES
    ]
    return {
        table.name: outcomes
        for result in stage_results
        for table, outcomes in result.items()
    }


def _is_missing_parent() -> Column:
    return F.col("outcome").startswith("unknown_")


def _pending_table_name(table: Table) -> str:
    return f"{table.name}_pending"


def _initialize_and_recover(table: Table, warehouse: Warehouse) -> None:
    """Create missing tables and complete any interrupted run."""
    warehouse.create(table.name, table.schema)
    warehouse.create(
        rejects_table_name(table), f"{table.staged_schema}, outcome string"
    )
    warehouse.create(
        load_audit_table_name(table),
        f"row_id bigint, {table.key} bigint, run_no int, outcome string",
    )
    if warehouse.exists(_pending_table_name(table)):
        _apply_pending(table, warehouse, resumed=True)


def _validate_and_load(
    incoming: DataFrame, table: Table, warehouse: Warehouse, run_no: int | None = None
) -> None:
    parents = {
        field.parent.name: warehouse.read(field.parent.name)
        for field in table.foreign_keys
    }
    with scratch_tables(warehouse.spark) as store:
        validated = assign_load_outcomes(
            incoming, table, parents, warehouse.read(table.name), store
        )
        warehouse.replace(
            _pending_table_name(table),
            validated.withColumn("run_no", F.lit(run_no).cast("int")),
        )


def _apply_pending(table: Table, warehouse: Warehouse, resumed: bool = False) -> None:
    """Apply pending outcomes to the target, rejects and audit tables.

    When ``resumed`` after an interruption, all writes are idempotent.
    """
    pending = warehouse.read(_pending_table_name(table))

    def append_loaded() -> None:
        rows = get_loaded_rows(pending, table)
        warehouse.append(
            table.name,
            (
                rows.join(warehouse.read(table.name), table.key, "left_anti")
                if resumed
                else rows
            ),
        )

    def update_rejects() -> None:
        unchanged = warehouse.read(rejects_table_name(table)).join(
            pending, "row_id", "left_anti"
        )
        warehouse.replace(
            rejects_table_name(table),
            unchanged.unionByName(get_rejected_rows(pending, table)),
        )

    def append_audit_log() -> None:
        audit_log = warehouse.read(load_audit_table_name(table))
        delivered = pending.filter(F.col("run_no").isNotNull())
        warehouse.append(
            load_audit_table_name(table),
            delivered.join(audit_log, ["row_id", "run_no"], "left_anti"),
        )

    run_concurrently(
        warehouse.spark,
        lambda write: write(),
        [append_loaded, update_rejects, append_audit_log],
    )
    warehouse.drop(_pending_table_name(table))


def _with_stored_values(
    outcomes: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    """Add the columns of all four tables, with stored values for loaded rows of ``table`` and nulls elsewhere."""
    is_loaded = F.col("outcome") == LOADED
    loaded = outcomes.filter(is_loaded).join(stored, F.col("id") == F.col(table.key))
    rows = loaded.unionByName(outcomes.filter(~is_loaded), allowMissingColumns=True)
    null_columns = {
        column: F.lit(None).cast(dtype)
        for column, dtype in _ALL_TYPES.items()
        if column not in table.types
    }
    return rows.withColumns(null_columns).select(*outcomes.columns, *_ALL_TYPES)


@job
def load_into_filled_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_run: int = 1,
) -> DataFrame:
    """Append two deliveries, odd batches then even batches, to tables seeded with the shop data.

    Returns every stored or attempted row with its latest run number (0 for seed rows) and outcome.
    """
    warehouse, staged = warehouse or Warehouse.fresh(spark), read_staged_tables(
        spark, data_dir
    )
    copy_missing_tables(read_shop_tables(spark, data_dir), warehouse)
    is_odd = F.col("batch_id") % 2 != 0
    for run_no, batch_filter in enumerate([is_odd, ~is_odd], first_run):
        load_delivery(
            {name: df.filter(batch_filter) for name, df in staged.items()},
            warehouse,
            run_no,
        )

    def build_report(table: Table) -> DataFrame:
        latest_aggs = F.max("run_no").alias("run_no"), F.max_by(
            "outcome", "run_no"
        ).alias("outcome")
        audit_log = warehouse.read(load_audit_table_name(table))
        is_loaded = F.col("outcome") == LOADED
        latest_attempts = audit_log.groupBy(F.col(table.key).alias("id"), "row_id").agg(
            *latest_aggs
        )
        candidates, unmatched = split_by_bloom_filter(
            warehouse.read(table.name), audit_log, table.key
        )
        seed_rows = candidates.join(
            latest_attempts.filter(is_loaded),
            F.col("id") == F.col(table.key),
            "left_anti",
        ).union(unmatched)
        labelled = seed_rows.withColumns(
            {"id": F.col(table.key), "run_no": F.lit(0), "outcome": F.lit(LOADED)}
        )
        return _with_stored_values(latest_attempts, table, candidates).unionByName(
            labelled, allowMissingColumns=True
        )

    return union_labelled(
        "table_name", {name: build_report(table) for name, table in TABLES.items()}
    )


@job
def reload_corrected_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the staged tables, then retry corrected rejects and rows rejected for a missing parent."""
    warehouse = warehouse or Warehouse.fresh(spark)
    initial_outcomes = load_shop(read_staged_tables(spark, data_dir), warehouse)
    retry_outcomes = reload_rejects(read_correction_tables(spark, data_dir), warehouse)

    def build_report(table: Table) -> DataFrame:
        initial = (
            initial_outcomes[table.name]
            .select("row_id", table.key, "outcome")
            .toDF("row_id", "first_id", "first_outcome")
        )
        outcomes = initial.join(retry_outcomes[table.name], "row_id", "left").select(
            "row_id",
            F.coalesce(table.key, "first_id").alias("id"),
            "first_outcome",
            F.coalesce("corrected", F.lit(False)).alias("corrected"),
            F.coalesce("outcome", "first_outcome").alias("outcome"),
        )
        return _with_stored_values(outcomes, table, warehouse.read(table.name))

    return union_labelled(
        "table_name", {name: build_report(table) for name, table in TABLES.items()}
    )
