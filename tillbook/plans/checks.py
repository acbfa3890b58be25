"""Data quality checks that report constraint violations in staged rows before they are loaded."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.conversions import cast_staged_value
from tillbook.operators import constraints
from tillbook.operators.frames import union_all, union_labelled
from tillbook.registry import job
from tillbook.schemas import (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    TABLES,
    Field,
    Table,
)
from tillbook.sources.parquet import read_staged_tables


def find_value_violations(df: DataFrame, field: Field) -> DataFrame:
    """Return rows whose parsed value is outside the field's allowed values or, if it has none, is not positive."""
    value = cast_staged_value(F.col(field.name), field.type)
    if field.allowed:
        rule_name = f"{field.noun}_domain"
        is_violation = ~value.isin(*field.allowed)
    else:
        rule_name = f"positive_{field.noun}"
        is_violation = value <= 0
    return df.filter(is_violation).select(
        F.lit(rule_name).alias("rule_name"),
        "row_id",
        F.col(field.name).alias("raw_text"),
    )


def build_conversion_report(df: DataFrame, field: Field, output_col: str) -> DataFrame:
    """Return each row's raw text and converted value, flagging non-null text that fails to parse as ``rejected``."""
    converted = df.select(
        F.lit(field.name).alias("column_name"),
        "row_id",
        F.col(field.name).alias("raw_text"),
        cast_staged_value(F.col(field.name), field.type).alias(output_col),
    )
    return converted.withColumn(
        "rejected", F.col("raw_text").isNotNull() & F.col(output_col).isNull()
    )


def _run_check_per_table(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Table], DataFrame],
    tables=TABLES.values(),
) -> DataFrame:
    staged = read_staged_tables(spark, data_dir)
    return union_labelled(
        "table_name",
        {table.staged_name: check(staged[table.name], table) for table in tables},
    )


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every null in the twelve required columns. A missing id is allowed, since loading assigns one."""

    def check(df: DataFrame, table: Table) -> DataFrame:
        return constraints.find_null_violations(
            df, [field.name for field in table.fields if field.required]
        )

    return _run_check_per_table(spark, data_dir, check)


@job
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys, distinguishing exact duplicates from conflicting rows."""

    def check(df: DataFrame, table: Table) -> DataFrame:
        return constraints.find_key_violations(
            df, table.key, [field.name for field in table.fields]
        )

    return _run_check_per_table(spark, data_dir, check)


@job
def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's declared maximum length."""

    def check(df: DataFrame, table: Table) -> DataFrame:
        return constraints.find_length_violations(df, table.length_limits)

    return _run_check_per_table(
        spark,
        data_dir,
        check,
        [table for table in TABLES.values() if table.length_limits],
    )


@job
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer emails. The comparison is sensitive to case, whitespace and Unicode form."""
    customers = read_staged_tables(spark, data_dir)["customers"]
    return constraints.find_duplicate_values(
        customers, "email", CUSTOMERS.key
    ).withColumnRenamed("keys", "customer_ids")


@job
def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and lines that reference a customer, order or product that doesn't exist."""
    staged = read_staged_tables(spark, data_dir)
    return union_all(
        constraints.find_orphans(
            staged[table.name], staged[field.parent.name], field.name
        ).select(
            F.lit(table.staged_name).alias("table_name"),
            "row_id",
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("missing_id"),
        )
        for table in TABLES.values()
        for field in table.foreign_keys
    )


@job
def check_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are zero or negative after rounding to cents."""
    return find_value_violations(
        read_staged_tables(spark, data_dir)["products"], PRODUCTS["unit_price"]
    )


@job
def check_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities that are zero or negative."""
    return find_value_violations(
        read_staged_tables(spark, data_dir)["order_items"], ORDER_ITEMS["quantity"]
    )


@job
def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses that don't exactly match one of the four allowed values."""
    return find_value_violations(
        read_staged_tables(spark, data_dir)["orders"], ORDERS["status"]
    )


@job
def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate any value rule: price, quantity or status."""
    checks = (check_positive_price, check_positive_quantity, check_status_domain)
    return union_all(check(spark, data_dir) for check in checks)


@job
def conform_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast price and quantity strings to numbers, flagging malformed values and overflow instead of failing."""
    staged = read_staged_tables(spark, data_dir)
    prices = build_conversion_report(
        staged["products"], PRODUCTS["unit_price"], "unit_price"
    )
    quantities = build_conversion_report(
        staged["order_items"], ORDER_ITEMS["quantity"], "quantity"
    )
    report = prices.unionByName(quantities, allowMissingColumns=True)
    return report.select(
        "column_name", "row_id", "raw_text", "unit_price", "quantity", "rejected"
    )


@job
def conform_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registration and order date strings, flagging invalid values instead of coercing them."""
    staged = read_staged_tables(spark, data_dir)
    registration_dates = build_conversion_report(
        staged["customers"], CUSTOMERS["registration_date"], "date_value"
    )
    return registration_dates.unionByName(
        build_conversion_report(staged["orders"], ORDERS["order_date"], "date_value")
    )
