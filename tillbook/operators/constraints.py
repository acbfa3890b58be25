"""Data quality checks that find violations of the table constraints a database would enforce on insert."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import anti_join, prepare_for_skew_join


def find_null_violations(
    frame: DataFrame, required_columns: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Return one row, with its ``column_name``, for each null in a required column."""
    null_flags = frame.select(
        row_id, *(F.col(name).isNull().alias(name) for name in required_columns)
    )
    return (
        null_flags.unpivot(row_id, list(required_columns), "column_name", "is_null")
        .filter("is_null")
        .drop("is_null")
    )


def find_length_violations(
    frame: DataFrame, max_lengths: Mapping[str, int], row_id: str = "row_id"
) -> DataFrame:
    """Return one row for each string that exceeds its column's maximum length in code points."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.char_length(name).alias("actual_length"),
            F.lit(max_length).alias("max_length"),
        )
        for name, max_length in max_lengths.items()
    ]
    return frame.select(row_id, F.inline(F.array(*length_structs))).filter(
        F.col("actual_length") > F.col("max_length")
    )


def find_key_violations(
    frame: DataFrame, key: str, value_columns: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Return one row per duplicate key, and one for all null keys.

    ``versions`` counts distinct combinations of ``value_columns``: 1 means exact duplicates, more means a conflict.
    """
    versions = frame.groupBy(key, *value_columns).agg(
        F.count("*").alias("copies"), F.min(row_id).alias("first_row_id")
    )
    key_stats = versions.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("copies").alias("row_count"),
        F.min("first_row_id").alias("first_row_id"),
        F.count("*").alias("versions"),
    )
    return key_stats.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def find_duplicate_values(
    frame: DataFrame, column: str, key: str, row_id: str = "row_id"
) -> DataFrame:
    """Return one row per duplicated non-null value, with the number of distinct ``keys`` using it."""
    value_stats = (
        frame.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("keys"),
            F.min(row_id).alias("first_row_id"),
            F.max(row_id).alias("last_row_id"),
        )
    )
    return value_stats.filter(F.col("row_count") > 1)


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null foreign ``key`` has no match in ``parent``."""
    return anti_join(child.filter(F.col(key).isNotNull()), parent, key)


def _find_first_occurrences(
    frame: DataFrame, columns: Sequence[str], row_id: str, output_col: str
) -> DataFrame:
    """Return each duplicated combination of ``columns`` with its lowest ``row_id``."""
    occurrences = frame.groupBy(*columns).agg(
        F.min(row_id).alias(output_col), F.count("*").alias("_rows")
    )
    return prepare_for_skew_join(occurrences.filter(F.col("_rows") > 1).drop("_rows"))


def later_holders(
    frame: DataFrame, columns: Sequence[str], row_id: str, first: str
) -> DataFrame:
    """Return rows that duplicate an earlier row's non-null ``columns``, with the lowest ``row_id`` as ``first``."""
    duplicates = frame.join(
        _find_first_occurrences(frame, columns, row_id, first), list(columns)
    )
    return duplicates.filter(F.col(row_id) > F.col(first))


def with_duplicate_flag(
    frame: DataFrame,
    column: str,
    flag_col: str,
    condition: Column | None = None,
    row_id: str = "row_id",
) -> DataFrame:
    """Add ``flag_col``, marking repeats of an earlier non-null value among the rows that match ``condition``."""
    condition = F.lit(True) if condition is None else condition
    first_occurrences = _find_first_occurrences(
        frame.filter(condition), [column], row_id, "_first_row"
    )
    is_duplicate = F.coalesce(
        condition & (F.col(row_id) > F.col("_first_row")), F.lit(False)
    )
    return frame.join(first_occurrences, column, "left").select(
        *frame.columns, is_duplicate.alias(flag_col)
    )
