"""Typed Parquet tables in a single Spark catalog database, with a directory for non-table files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import get_checkpoint_dir
from tillbook.files import SharedPath

_PENDING_PROPERTY = "tillbook.pending"
_PARTS_PROPERTY = "tillbook.parts"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _generate_unique_name() -> str:
    return f"tillbook_{uuid.uuid4().hex}"


class Warehouse:
    """Storage for job outputs. Assumes one writer per table at a time."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self.folder = str(SharedPath(spark, folder))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location",
            args={"location": self.path(f"{database}.db")},
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage. Its files are retained until the application exits."""
        return cls(
            spark,
            _generate_unique_name(),
            str(SharedPath(spark, get_checkpoint_dir(spark)).folder_until_exit()),
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Warehouse]:
        """Yield an empty warehouse that is dropped when the context exits."""
        with SharedPath(
            spark, get_checkpoint_dir(spark)
        ).temporary_folder() as temp_dir:
            warehouse = cls(spark, _generate_unique_name(), str(temp_dir))
            try:
                yield warehouse
            finally:
                spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")

    def path(self, relative_path: str) -> str:
        """Return the full path of a non-table file or directory in the warehouse."""
        return f"{self.folder}/{relative_path}"

    def sql_name(self, name: str) -> str:
        """Return the qualified table name, quoted for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def tables(self) -> list[str]:
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def create(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table with the given schema if it doesn't exist."""
        partition_clause = ""
        if partition_by:
            columns = ", ".join(map(_quote_identifier, partition_by))
            partition_clause = (
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({columns})"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(name)} ({schema}) USING parquet {partition_clause}"
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, matching columns by name."""
        self._insert(name, df, overwrite=False)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or fully overwrite a table with ``df``, which may be derived from the table itself.

        The new data is staged first, so a failed write leaves either the old data or no table at all.
        """
        if partition_by is None:
            self._write_and_switch(name, df)
        elif self.exists(name) and (existing_partitions := self._partitions(name)):
            self.replace_partitions(name, df, partition_by, existing_partitions)
        else:
            self.overwrite(name, df, [partition_by])

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Idempotently overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        schema = ", ".join(
            f"{_quote_identifier(column)} {dtype}" for column, dtype in df.dtypes
        )
        self.create(name, schema, partition_by)
        # Rebalancing coalesces each small partition into one file and splits large ones across tasks.
        self._insert(
            name,
            self._as_declared(name, df).hint("rebalance", *partition_by),
            overwrite=True,
        )

    def publish_view(
        self,
        name: str,
        query: str,
        backing_tables: Sequence[str],
        properties: Mapping[str, object],
    ) -> None:
        """Create the view ``name``, which takes ownership of ``backing_tables``. An existing view is replaced atomically."""
        previous_tables = self._parts(name)
        if not previous_tables:
            self.drop(name)
        properties_sql = ", ".join(
            f"'{key}' = '{value}'"
            for key, value in {
                **properties,
                _PARTS_PROPERTY: ",".join(backing_tables),
            }.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(name)} TBLPROPERTIES ({properties_sql}) AS {query}"
        )
        for table in set(previous_tables) - set(backing_tables):
            self.drop(table)

    def drop(self, name: str) -> None:
        """Drop a table, or a view and its backing tables, if it exists."""
        backing_tables = self._parts(name)
        self.spark.sql(
            f"DROP {'VIEW' if backing_tables else 'TABLE'} IF EXISTS {self.sql_name(name)}"
        )
        for table in backing_tables:
            self.drop(table)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, partition_values: Collection
    ) -> None:
        """Replace the partitions in ``partition_values`` (dates or integers) with ``df``, leaving the rest unchanged.

        ``df`` may be derived from the table itself. It is first staged on shared storage and
        recorded in a table property, so ``finish_pending`` can complete an interrupted swap.
        """
        with SharedPath(self.spark, get_checkpoint_dir(self.spark)).temporary_folder(
            keep_on_failure=True
        ) as staging_dir:
            staged = staging_dir / "rows"
            df.hint("rebalance", column).write.partitionBy(column).parquet(str(staged))
            written_partitions = set(staged.names())
            emptied = [
                str(value)
                for value in partition_values
                if f"{column}={value}" not in written_partitions
            ]
            pending_swap = {"staged": str(staged), "column": column, "emptied": emptied}
            self.set_property(name, _PENDING_PROPERTY, json.dumps(pending_swap))
            self._swap(name, **pending_swap)

    def finish_pending(self, name: str) -> None:
        """Complete an interrupted ``replace_partitions``, if there is one."""
        pending_swap = self.properties(name).get(_PENDING_PROPERTY)
        if pending_swap:
            self._swap(name, **json.loads(pending_swap))

    def properties(self, name: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name(name)}").collect()
        )

    def set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(name)} SET TBLPROPERTIES ('{key}' = :value)",
            args={"value": value},
        )

    def _write_and_switch(self, name: str, df: DataFrame) -> None:
        table_exists = self.exists(name)
        staging_table = self.sql_name(f"{name}_{uuid.uuid4().hex}")
        (self._as_declared(name, df) if table_exists else df).write.saveAsTable(
            staging_table, format="parquet"
        )
        if table_exists:
            self.drop(name)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.sql_name(name)}")

    def _as_declared(self, name: str, df: DataFrame) -> DataFrame:
        target_schema = self.read(name).schema
        if set(target_schema.names) != set(df.columns):
            raise ValueError(
                f"Table {name} exists with other columns than {', '.join(df.columns)}"
            )
        return df.select(
            [
                F.col(_quote_identifier(column.name)).cast(column.dataType)
                for column in target_schema
            ]
        )

    def _parts(self, name: str) -> list[str]:
        property_value = self.exists(name) and self.properties(name).get(
            _PARTS_PROPERTY
        )
        return property_value.split(",") if property_value else []

    def _swap(self, name: str, staged: str, column: str, emptied: list[str]) -> None:
        table = self.sql_name(name)
        self._insert(
            name,
            self.spark.read.schema(self.read(name).schema).parquet(staged),
            overwrite=True,
        )
        if emptied:
            partition_specs = ", ".join(
                f"PARTITION ({_quote_identifier(column)} = '{value}')"
                for value in emptied
            )
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition_specs}")
        self.spark.sql(
            f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{_PENDING_PROPERTY}')"
        )

    def _insert(self, name: str, df: DataFrame, overwrite: bool) -> None:
        table = self.sql_name(name)
        df.select(
            [_quote_identifier(column) for column in self.read(name).columns]
        ).write.insertInto(table, overwrite)
        # Streaming queries write through their own session, leaving this session's cached file listing stale.
        self.spark.catalog.refreshTable(table)

    def _partitions(self, name: str) -> list[str]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name(name)}"
        ).collect()
        return [row.partition.partition("=")[2] for row in partition_rows]
