"""Failure drills for the two publishing failure modes: invalid data and a partial write.

The drills run the production publishing code against a temporary warehouse, so they can safely
verify a new cluster or file system before it is used for production outputs.
"""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize
from tillbook.operators.frames import union_labelled
from tillbook.plans.etl import Outputs, output_totals, publish
from tillbook.plans.lines import filter_orders_before
from tillbook.plans.summary import transform
from tillbook.plans.validation import ValidationError, build_unvalidated_summary
from tillbook.registry import job
from tillbook.sources.parquet import read_shop_tables, read_staged_tables
from tillbook.sources.warehouse import Warehouse

EARLIER_RUN_DATE = date(2024, 7, 1)


class SimulatedFailure(Exception):
    """Raised to inject a failure during a drill."""


class _FailsBeforeCsvWrite(Outputs):
    def write_csv(self, summary: DataFrame) -> None:
        raise SimulatedFailure("The table is replaced and the CSV is not")


def _try_publish(summary: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Try to publish a summary, and return one row with the validation result and each sink's row count."""
    outputs = Outputs.inside(warehouse)
    raised, failed_checks = False, []
    try:
        publish(summary, outputs)
    except ValidationError as error:
        raised, failed_checks = True, sorted(error.violations)
    row_counts = {"table": 0, "csv": 0}
    if warehouse.exists(outputs.table):
        row_counts = {sink: df.count() for sink, df in outputs.read_back().items()}
    return warehouse.spark.range(1).select(
        F.lit(raised).alias("raised"),
        F.lit(",".join(failed_checks)).alias("failed_checks"),
        *(
            F.lit(count).cast("bigint").alias(f"{sink}_rows")
            for sink, count in row_counts.items()
        ),
    )


@job
def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a valid summary, then attempt an unvalidated one, to show that a failed run leaves outputs unchanged."""
    summaries = {
        "shop": transform(read_shop_tables(spark, data_dir)),
        "staged": build_unvalidated_summary(read_staged_tables(spark, data_dir)),
    }
    with Warehouse.temporary(spark) as warehouse:
        return union_labelled(
            "run_name",
            {
                name: _try_publish(summary, warehouse)
                for name, summary in summaries.items()
            },
        )


@job
def etl_restart(
    spark: SparkSession, data_dir: str, earlier_run: date = EARLIER_RUN_DATE
) -> DataFrame:
    """Interrupt the summary job between its two writes and restart it, reporting both sinks' totals after each run.

    Run 1 publishes the orders dated before ``earlier_run``. Run 2 processes all orders and fails
    after overwriting the table. Run 3 reruns the job, with no cleanup required.
    """
    tables = read_shop_tables(spark, data_dir)
    runs = [
        (filter_orders_before(tables, earlier_run), Outputs),
        (tables, _FailsBeforeCsvWrite),
        (tables, Outputs),
    ]
    totals = {}
    with Warehouse.temporary(spark) as warehouse:
        for run_no, (source, outputs_class) in enumerate(runs, start=1):
            outputs = outputs_class.inside(warehouse)
            with suppress(SimulatedFailure):
                publish(transform(source), outputs)
            totals[run_no] = materialize(output_totals(outputs))
    return union_labelled("run_no", totals)
