"""DuckDB reference queries for testing incremental loads into populated tables."""

from tillbook.plans.loading_sql import (
    FIRST_LOAD,
    KEYS,
    build_load_ctes,
    fill_missing_ids_sql,
)
from tillbook.schemas import TABLES

_ALL_TYPES = {
    column: dtype for table in TABLES.values() for column, dtype in table.types.items()
}


def _stored_values(name: str) -> str:
    """Build a select list of all four tables' columns, using table ``name`` (aliased ``t``) and nulls for the rest."""
    return ", ".join(
        f"t.{column}" if column in TABLES[name].types else f"NULL::{dtype} AS {column}"
        for column, dtype in _ALL_TYPES.items()
    )


def _rejects(name: str, run_prefix: str) -> str:
    """Build a query for a run's rejected rows, with their staged values, assigned ids and outcomes."""
    return f"""
        SELECT s.* REPLACE (j.{KEYS[name]} AS {KEYS[name]}), outcome
        FROM staged_{name} s JOIN {run_prefix}_judged_{name} j USING (row_id) WHERE outcome <> 'loaded'
    """


def _select_odd_batches(name: str) -> str:
    key = KEYS[name]
    return fill_missing_ids_sql(
        f"FROM staged_{name} WHERE batch_id % 2 <> 0",
        key,
        f"(SELECT max({key}) FROM shop_{name})",
    )


def _select_even_batches_and_orphans(name: str) -> str:
    key = KEYS[name]
    return f"""
        {fill_missing_ids_sql(f"FROM staged_{name} WHERE batch_id % 2 = 0", key, f"(SELECT max({key}) FROM one_all_{name})")}
        UNION ALL SELECT * EXCLUDE (outcome) FROM ({_rejects(name, "one")}) WHERE outcome LIKE 'unknown%'
    """


def _select_corrections_and_orphans(name: str) -> str:
    key = KEYS[name]
    fields = ", ".join(f"c.{field.name}" for field in TABLES[name].fields)
    corrections = TABLES[name].corrections_name
    return f"""
        SELECT row_id, batch_id, coalesce(c.{key}, r.{key}) AS {key}, {fields}
        FROM ({_rejects(name, "loaded")}) r JOIN {corrections} c USING (row_id)
        QUALIFY correction_id = max(correction_id) OVER (PARTITION BY row_id)
        UNION ALL
        SELECT * EXCLUDE (outcome) FROM ({_rejects(name, "loaded")}) ANTI JOIN {corrections} USING (row_id)
        WHERE outcome LIKE 'unknown%'
    """


_TWO_DELIVERIES = f"{build_load_ctes('one', _select_odd_batches, 'shop')}, {build_load_ctes('two', _select_even_batches_and_orphans, 'one')}"

LOAD_INTO_FILLED_TABLES = f"WITH {_TWO_DELIVERIES} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, id, row_id, run_no, outcome, {_stored_values(name)}
    FROM (
        SELECT {key} AS id, row_id, 2 AS run_no, outcome FROM two_judged_{name}
        UNION ALL SELECT {key}, row_id, 1, outcome FROM one_judged_{name} ANTI JOIN two_judged_{name} USING (row_id)
        UNION ALL SELECT {key}, NULL, 0, 'loaded' FROM shop_{name})
    LEFT JOIN two_{name} t ON t.{key} = if(outcome = 'loaded', id, NULL)
    """ for name, key in KEYS.items())

_LOAD_AND_RELOAD = f"{FIRST_LOAD}, {build_load_ctes('again', _select_corrections_and_orphans, 'loaded')}"

RELOAD_CORRECTED_REJECTS = f"WITH {_LOAD_AND_RELOAD} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, row_id, id, first_outcome, corrected, outcome, {_stored_values(name)}
    FROM (
        SELECT row_id, coalesce(b.{key}, a.{key}) AS id, a.outcome AS first_outcome,
               a.outcome <> 'loaded' AND row_id IN (SELECT row_id FROM {TABLES[name].corrections_name}) AS corrected,
               coalesce(b.outcome, a.outcome) AS outcome
        FROM loaded_judged_{name} a LEFT JOIN again_judged_{name} b USING (row_id))
    LEFT JOIN again_{name} t ON t.{key} = if(outcome = 'loaded', id, NULL)
    """ for name, key in KEYS.items())
