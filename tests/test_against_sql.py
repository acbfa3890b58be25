"""Compare every job that can be expressed in SQL with its reference query on several datasets.

On the edge-case ("awkward") dataset, jobs that persist data run twice on the same warehouse to check idempotency.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.comparison import assert_matches_sql, sql_by_job
from tillbook import Warehouse
from tillbook.registry import all_jobs

JOBS = all_jobs()
SQL = sql_by_job()

SPARK_CONFIGS = {
    "typical": {},
    # Simulate a cluster by disabling broadcast joins and partition coalescing, and use a time zone far from UTC.
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty": {},
    "unsound": {},
}

# Reports must handle any amounts and dates, whereas publishing jobs correctly reject the invalid ("unsound") dataset.
REPORT_MODULES = ("summary", "audits", "anomalies", "revenue", "customers", "history")
REPORT_JOBS = [
    name for name in SQL if JOBS[name].__module__.rpartition(".")[2] in REPORT_MODULES
]
WAREHOUSE_JOBS = {
    name for name in SQL if "warehouse" in inspect.signature(JOBS[name]).parameters
}
# Atomic batch loads require an empty target table, which is covered by a separate test.
WAREHOUSE_JOBS.remove("load_batches_atomically")
CASES = [
    *((shop, name) for shop in ("typical", "awkward", "empty") for name in SQL),
    *(
        ("unsound", name)
        for name in [*REPORT_JOBS, "restate_changed_months", "column_profile"]
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single job on small tables leaves most cores idle."""
    data_dirs = {shop: request.getfixturevalue(f"{shop}_dir") for shop in SPARK_CONFIGS}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # Start the Py4J callback server up front so threads don't race to start it on their first foreachBatch.
    ensure_callback_server_started(spark.sparkContext._gateway)

    def compare(shop, name):
        session = spark.newSession()
        for key, value in SPARK_CONFIGS[shop].items():
            session.conf.set(key, value)
        runs = (
            [{"warehouse": Warehouse.fresh(session)}] * 2
            if shop == "awkward" and name in WAREHOUSE_JOBS
            else [{}]
        )
        for options in runs:
            assert_matches_sql(
                JOBS[name](session, data_dirs[shop], **options),
                SQL[name],
                data_dirs[shop],
            )

    pool = ThreadPoolExecutor(5)
    yield {
        (case["shop"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_job_matches_reference_sql(comparisons, shop, name):
    comparisons[shop, name].result()
