import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shops import (
    MINI_SHOP,
    generate_edge_case_shop,
    generate_invalid_shop,
    write_shop_tables,
)
from tillbook import Warehouse
from tillbook.session import create_spark_session
from tillbook.sources.parquet import read_shop_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_spark_session(
        SparkSession.builder.master("local[*]").config(map=spark_conf)
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def no_real_database():
    """Unset ``DATABASE_URL`` so that tests do not connect to a real database."""
    with pytest.MonkeyPatch.context() as patch:
        patch.delenv("DATABASE_URL", raising=False)
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are shuffled like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_shop(seed=7)
    )


@pytest.fixture(scope="session")
def unsound_dir(tmp_path_factory):
    return write_shop_tables(
        tmp_path_factory.mktemp("unsound"), **generate_invalid_shop(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def mini_dir(tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("mini"), **MINI_SHOP)


@pytest.fixture
def mini(spark, mini_dir):
    return dict(read_shop_tables(spark, mini_dir))
