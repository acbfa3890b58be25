"""Source data quality checks: constraint violations in the extracted tables and change log latency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import total
from tillbook.functions.periods import DAY_MICROS, HOUR_MICROS, utc_day
from tillbook.operators.constraints import find_orphans
from tillbook.operators.frames import union_all, union_labelled
from tillbook.registry import job
from tillbook.schemas import TABLES, Table, Tables
from tillbook.sources.parquet import read_change_logs, read_shop_tables


def _build_violation_conditions(table: Table) -> dict[tuple[str, str], Column]:
    """Return the violation condition for each row-level constraint, keyed by column and rule name."""
    conditions = {(table.key, "not_null"): F.col(table.key).isNull()}
    for field in table.fields:
        value = F.col(field.name)
        if field.required:
            conditions[field.name, "not_null"] = value.isNull()
        if field.max_length:
            conditions[field.name, "max_length"] = (
                F.char_length(value) > field.max_length
            )
        if field.positive:
            conditions[field.name, "positive"] = value <= 0
        if field.allowed:
            conditions[field.name, "allowed_values"] = ~value.isin(*field.allowed)
    return conditions


def _aggregate_and_unpivot(
    df: DataFrame, counts: dict[tuple[str, str], Column]
) -> DataFrame:
    """Compute all ``counts`` in a single pass over ``df`` and return one row per aggregate."""
    results = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            count.alias("violations"),
        )
        for (column, rule), count in counts.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def build_constraint_report(tables: Tables, table: Table) -> DataFrame:
    """Count the rows of a typed table that violate each of its declared constraints."""
    df = tables[table.name]
    reports = [
        _aggregate_and_unpivot(
            df,
            {
                rule: F.count_if(is_violation)
                for rule, is_violation in _build_violation_conditions(table).items()
            },
        )
    ]
    for name in [table.key, *(field.name for field in table.fields if field.unique)]:
        reports.append(
            _aggregate_and_unpivot(
                df, {(name, "unique"): F.count(name) - F.count_distinct(name)}
            )
        )
    for field in table.foreign_keys:
        orphans = find_orphans(
            df.groupBy(field.name).count(), tables[field.parent.name], field.name
        )
        reports.append(
            _aggregate_and_unpivot(
                orphans, {(field.name, "foreign_key"): total("count")}
            )
        )
    return union_all(reports)


def build_delivery_report(change_log: DataFrame) -> DataFrame:
    """Report change counts, duplicate deliveries and arrival delays per UTC day of receipt."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (
        change_log.groupBy("change_id", "changed_at", "received_at")
        .agg(F.count("*").alias("deliveries"))
        .groupBy(utc_day("received_at").alias("received_on"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("deliveries") - 1).alias("repeated_deliveries"),
            F.count_if(delay_micros > DAY_MICROS).alias("over_a_day_late"),
            F.count_if(delay_micros < 0).alias("dated_after_receipt"),
            (F.max(delay_micros) / HOUR_MICROS).alias("longest_delay_hours"),
        )
    )


@job
def check_shop_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every declared constraint in the shop tables, since Parquet files don't enforce them."""
    tables = read_shop_tables(spark, data_dir)
    reports = {
        table.shop_name: build_constraint_report(tables, table)
        for table in TABLES.values()
    }
    return union_labelled("table_name", reports)


@job
def change_log_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily change log latency and duplicate deliveries, to tune streaming lateness thresholds."""
    logs = read_change_logs(spark, data_dir)
    return union_labelled(
        "log_name",
        {TABLES[name].log_name: build_delivery_report(logs[name]) for name in logs},
    )
