"""The five data quality checks that a summary must pass before it is published."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.conversions import parse_integer, parse_price
from tillbook.functions.measures import zero_if_null
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.partitioning import rebalance_by_keys
from tillbook.plans.lines import DEFAULT_RULES, Rules, drop_cancelled, drop_suspicious
from tillbook.plans.summary import compute_customer_totals, summary_columns
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_staged_tables


def _count_nulls(name: str) -> Column:
    return F.count_if(F.col(name).isNull())


def _count_non_positive(name: str) -> Column:
    return F.count_if(zero_if_null(name) <= 0)


def _count_duplicates(name: str) -> Column:
    return F.count(name) - F.count_distinct(name)


# Each check is an aggregate that counts its violations, so an empty summary passes them all.
CHECKS = {
    "no_null_customer_id": partial(_count_nulls, "customer_id"),
    "no_null_customer_name": partial(_count_nulls, "customer_name"),
    "positive_total_revenue": partial(_count_non_positive, "total_revenue"),
    "unique_customer_id": partial(_count_duplicates, "customer_id"),
    "positive_total_orders": partial(_count_non_positive, "total_orders"),
}


class ValidationError(ValueError):
    """Raised when a summary fails validation. ``violations`` maps each failed check to its violation count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(violations)
        self.violations = violations

    def __str__(self) -> str:
        failures = ", ".join(
            f"{name} ({count} violations)"
            for name, count in sorted(self.violations.items())
        )
        return f"The summary failed validation: {failures}"


def check_summary(
    summary: DataFrame, check_names: Sequence[str] = tuple(CHECKS)
) -> DataFrame:
    """Evaluate the checks in a single pass, returning one row per check with ``violations`` and ``passed``."""
    violation_counts = [CHECKS[name]().alias(name) for name in check_names]
    report = summary.agg(*violation_counts).unpivot(
        [], list(check_names), "check_name", "violations"
    )
    return report.withColumn("passed", F.col("violations") == 0)


def validate(summary: DataFrame) -> dict[str, bool]:
    """Run all checks and return the results by name, or raise a ``ValidationError`` listing every failed check."""
    report = check_summary(summary).collect()
    failed = {
        check.check_name: check.violations for check in report if not check.passed
    }
    if failed:
        raise ValidationError(failed)
    return {check.check_name: check.passed for check in report}


def build_unvalidated_summary(
    staged: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the summary from unvalidated staging tables, with one row per staged customer row.

    Duplicate ids multiply revenue, as they would in a plain join. Duplicates are pre-aggregated into summed
    prices and counts to avoid a many-to-many join explosion when an id is duplicated in two tables.
    Lines are summed in a separate stage, so those tasks don't also hold the sort buffers of the product join.
    """
    price_sum = F.sum(parse_price(F.col("unit_price"))).alias("prices")
    products = staged["products"].groupBy("product_id", "category").agg(price_sum)
    row_count = F.count("*").alias("copies")
    orders = (
        drop_cancelled(staged["orders"], rules)
        .groupBy("order_id", "customer_id")
        .agg(row_count)
    )
    items = drop_suspicious(
        staged["order_items"].withColumn("quantity", parse_integer(F.col("quantity"))),
        rules,
    )
    amounts = items.join(products, "product_id").withColumn(
        "amount", F.col("quantity") * F.col("prices")
    )
    lines = (
        rebalance_by_keys(amounts, "order_id")
        .groupBy("order_id", "category")
        .agg(F.sum("amount").alias("amount"))
        .join(orders, "order_id")
        .withColumn("line_total", F.col("amount") * F.col("copies"))
    )
    summary = staged["customers"].join(
        prepare_for_skew_join(compute_customer_totals(lines)), "customer_id", "left"
    )
    return summary.withColumn("total_orders", zero_if_null("total_orders")).select(
        summary_columns()
    )


def _check_staged(spark: SparkSession, data_dir: str, *check_names: str) -> DataFrame:
    return check_summary(
        build_unvalidated_summary(read_staged_tables(spark, data_dir)), check_names
    )


@job
def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five data quality checks on the summary built from unvalidated staging tables."""
    return _check_staged(spark, data_dir, *CHECKS)


@job
def no_null_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the unvalidated summary with a null customer id."""
    return _check_staged(spark, data_dir, "no_null_customer_id")


@job
def no_null_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the unvalidated summary with a null customer name."""
    return _check_staged(spark, data_dir, "no_null_customer_name")


@job
def positive_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the unvalidated summary with null or non-positive revenue."""
    return _check_staged(spark, data_dir, "positive_total_revenue")


@job
def unique_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the unvalidated summary with a duplicate customer id, excluding the first occurrence."""
    return _check_staged(spark, data_dir, "unique_customer_id")


@job
def positive_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the unvalidated summary with a null or non-positive order count."""
    return _check_staged(spark, data_dir, "positive_total_orders")
