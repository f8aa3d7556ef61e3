"""Warehouse constraint checks, implemented as queries because Parquet enforces no constraints.

Each check reduces its table to groups of rows, with a ``row_count`` and a ``broken`` flag. Filter
on ``broken`` to see the violations, or pass checks to :func:`summarize_checks`.
Key checks also report the violating key as ``offender``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from paystar.concurrency import run_concurrently
from paystar.functions.contacts import has_non_company_contact
from paystar.functions.labels import LABEL_VALUES
from paystar.operators.relational import (
    fits_broadcast,
    colocated_join,
    skew_safe_join,
    bucketed_lookup,
    coalesce_to_cores,
    union_all,
)
from paystar.schema import (
    DIMENSIONS,
    EMPLOYEE,
    FACT_TABLE,
    PRIMARY_KEYS,
    TIME_KEY,
    TIME_TABLE,
)
from paystar.settings import Settings
from paystar.sources.folders import materialize

Tables = Mapping[str, DataFrame]
Checks = Mapping[tuple[str, str], DataFrame]
"""Checks keyed by table name and rule."""

_MAX_REPORTED_KEYS = 5
_HASHES_PER_SLOT = 50_000


class Violation(NamedTuple):
    """The number of rows in a table that violate a rule, and the first few violating keys."""

    table: str
    rule: str
    rows: int
    keys: Sequence[str | None]

    def __str__(self) -> str:
        return f"{self.rows} rows of {self.table} break {self.rule}, with keys such as {self.keys}"


class ConstraintViolation(Exception):
    """Raised when tables that are about to be published violate a constraint."""

    def __init__(self, violations: Sequence[Violation]) -> None:
        super().__init__("; ".join(map(str, violations)))
        self.violations = violations


def check_primary_key(table: DataFrame, key: str) -> DataFrame:
    """Return one row per key, flagged as ``broken`` if the key is null or duplicated."""
    key_counts = table.groupBy(key).agg(expr("count(*) AS row_count"))
    is_violation = expr(f"{key} IS NULL OR row_count > 1")
    return key_counts.withColumns({"offender": col(key), "broken": is_violation})


def check_large_primary_key(table: DataFrame, key: str) -> DataFrame:
    """Run :func:`check_primary_key` with all valid keys as one group, to avoid shuffling them."""
    candidates = _find_key_violation_candidates(table, key)
    key_check = check_primary_key(
        table.limit(0) if candidates is None else candidates, key
    )
    violations = materialize(key_check.filter("broken"))
    counts = table.selectExpr("count(*) AS row_count").union(
        violations.selectExpr("-row_count")
    )
    valid_group = counts.selectExpr("sum(row_count) AS row_count", "false AS broken")
    return violations.unionByName(valid_group, allowMissingColumns=True)


def check_single_current_version(history: DataFrame, key: str) -> DataFrame:
    """Flag each natural key that is null or does not have exactly one current version."""
    return history.groupBy(key).agg(
        expr("count(*) AS row_count"),
        expr(f"{key} IS NULL OR count_if(is_current) <> 1 AS broken"),
    )


def check_rows(table: DataFrame, is_violation: Column) -> DataFrame:
    """Flag each row where ``is_violation`` is true. As in SQL, a row passes if it is null."""
    return table.withColumns(
        {"row_count": lit(1), "broken": is_violation.eqNullSafe(True)}
    )


def check_domain(
    table: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Flag each row where ``column`` is neither null nor one of ``allowed_values``."""
    return check_rows(table, ~col(column).isin(*allowed_values))


def check_foreign_keys(
    tables: Tables, targets: Sequence[str] = tuple(PRIMARY_KEYS)
) -> DataFrame:
    """Flag each combination of fact keys in which a non-null key is missing from its target table.

    Orphan keys are computed eagerly for each target table, and the facts are joined only to those.
    After the time key is checked, an employee's yearly facts are aggregated into one row.
    """
    orphan_keys = _find_orphan_keys(
        tables, [name for name in targets if name != FACT_TABLE]
    )

    def flag_orphans(df: DataFrame, table: str) -> DataFrame:
        key = PRIMARY_KEYS[table]
        bucket_key = EMPLOYEE.natural_key
        orphans = orphan_keys[table].withColumn("stray", col(key))
        if table == TIME_TABLE:
            joined = skew_safe_join(df, orphans, key, how="left")
        else:
            joined = bucketed_lookup(
                df, orphans, key, bucket_key, "left", tables[FACT_TABLE]
            )
        return joined.withColumn("offender", coalesce("offender", "stray")).drop(
            key, "stray"
        )

    dimensions = [
        dimension for dimension in DIMENSIONS if dimension.table in orphan_keys
    ]
    keys = (
        [EMPLOYEE.natural_key, *(d.surrogate_key for d in dimensions)]
        if dimensions
        else []
    )
    facts = tables[FACT_TABLE].selectExpr(
        *keys, TIME_KEY, "CAST(NULL AS string) AS offender"
    )
    time_checked = (
        flag_orphans(facts, TIME_TABLE) if TIME_TABLE in orphan_keys else facts
    )
    groups = time_checked.groupBy(*keys, "offender").agg(expr("count(*) AS row_count"))
    for dimension in dimensions:
        groups = flag_orphans(groups, dimension.table)
    return groups.withColumn("broken", isnotnull("offender"))


def primary_key_checks(tables: Tables) -> Checks:
    """Build a primary key check for each table."""
    checks = {}
    for name, df in tables.items():
        check_fn = check_primary_key if fits_broadcast(df) else check_large_primary_key
        checks[name, "primary_key"] = check_fn(df, PRIMARY_KEYS[name])
    return checks


def all_checks(tables: Tables, settings: Settings) -> Checks:
    """Build checks for every declared constraint of the six tables and for version integrity."""
    checks = {
        **primary_key_checks(tables),
        (FACT_TABLE, "foreign_key"): check_foreign_keys(tables),
    }
    for dimension in DIMENSIONS:
        name, label = dimension.table, dimension.label
        checks[name, "one_current"] = check_single_current_version(
            tables[name], dimension.natural_key
        )
        if label:
            checks[name, "domain"] = check_domain(
                tables[name], label, LABEL_VALUES[label]
            )
    has_invalid_contact = has_non_company_contact(settings)
    checks[EMPLOYEE.table, "pattern"] = check_rows(
        tables[EMPLOYEE.table], has_invalid_contact
    )
    return checks


def summarize_checks(checks: Checks) -> DataFrame:
    """Return one row per check with ``rows_checked`` and ``violations``, even for empty tables."""
    groups = union_all(
        check.selectExpr(
            f"'{table}' AS table_name", f"'{rule}' AS rule", "row_count", "broken"
        )
        for (table, rule), check in checks.items()
    )
    placeholder_rows = ", ".join(
        f"('{table}', '{rule}', 0L, false)" for table, rule in checks
    )
    return (
        groups.union(groups.sparkSession.sql(f"VALUES {placeholder_rows}"))
        .groupBy("table_name", "rule")
        .agg(
            expr("sum(row_count) AS rows_checked"),
            expr("sum(if(broken, row_count, 0)) AS violations"),
        )
    )


def enforce_checks(checks: Checks) -> None:
    """Run key checks as a single query.

    Raises:
        ConstraintViolation: At least one row fails a check.
    """
    if violations := _collect_violations(checks):
        raise ConstraintViolation(violations)


def enforce_keys(tables: Tables, changed_tables: Sequence[str]) -> None:
    """Enforce the key constraints that new or rekeyed rows in ``changed_tables`` can violate.

    Assumes the star schema was valid before the change. Checks the primary keys of those tables
    and the fact table's foreign keys to them, or all foreign keys if the fact table changed.

    Raises:
        ConstraintViolation: A key constraint is violated.
    """
    large_tables = [
        name
        for name in changed_tables
        if name == FACT_TABLE or not fits_broadcast(tables[name])
    ]
    targets = tuple(PRIMARY_KEYS) if FACT_TABLE in changed_tables else changed_tables

    def check_small_tables_and_foreign_keys() -> list[Violation]:
        pk_checks = primary_key_checks(
            {name: tables[name] for name in changed_tables if name not in large_tables}
        )
        fk_checks = {(FACT_TABLE, "foreign_key"): check_foreign_keys(tables, targets)}
        return _collect_violations({**pk_checks, **fk_checks})

    def check_large_table(name: str) -> list[Violation]:
        candidates = _find_key_violation_candidates(tables[name], PRIMARY_KEYS[name])
        if candidates is None:
            return []
        key_check = check_primary_key(candidates, PRIMARY_KEYS[name]).drop(
            PRIMARY_KEYS[name]
        )
        return _collect_violations(
            {(name, "primary_key"): materialize(key_check.filter("broken"))}
        )

    tasks = [
        check_small_tables_and_foreign_keys,
        *(partial(check_large_table, name) for name in large_tables),
    ]
    results = run_concurrently(tables[FACT_TABLE].sparkSession, tasks)
    if any(results):
        raise ConstraintViolation(
            sorted(violation for result in results for violation in result)
        )


def _find_orphan_keys(tables: Tables, targets: Sequence[str]) -> dict[str, DataFrame]:
    """Return the distinct fact keys missing from each target table. Omitted targets have none.

    An employee key is first looked up among that employee's own versions, which are in the same
    bucket as the facts. The whole dimension is searched only if that lookup finds no match.
    """

    def find_missing_keys(keys_df: DataFrame, table: str) -> DataFrame:
        key = PRIMARY_KEYS[table]
        return skew_safe_join(
            keys_df.toDF(key).distinct(), tables[table].select(key), key, how="anti"
        )

    def find_candidates(table: str) -> DataFrame:
        key = PRIMARY_KEYS[table]
        bucket_key = EMPLOYEE.natural_key
        facts = tables[FACT_TABLE].filter(f"{key} IS NOT NULL")
        if table == EMPLOYEE.table:
            fact_keys = facts.select(bucket_key, key).distinct()
            dim_keys = tables[table].select(bucket_key, key)
            unmatched = colocated_join(fact_keys, dim_keys, key, bucket_key, "anti")
        else:
            unmatched = find_missing_keys(coalesce_to_cores(facts.select(key)), table)
        return unmatched.selectExpr(f"'{table}' AS target", f"{key} AS key")

    if not targets:
        return {}
    candidates = materialize(union_all(map(find_candidates, targets)))
    return {
        table: materialize(
            find_missing_keys(
                candidates.filter(candidates.target == table).select("key"), table
            )
        )
        for (table,) in candidates.select("target").distinct().collect()
    }


def _find_key_violation_candidates(table: DataFrame, key: str) -> DataFrame | None:
    """Return the rows whose key may be null or duplicated, or ``None`` if there are none.

    Compares hashes an eighth of the keys' size. Each hash is a ``slot`` and a four-byte fingerprint
    (``mark``), which is 0 for a null key. About one valid key in 100,000 collides with another on
    both, so candidates must still be compared by their actual keys.
    """
    num_slots = table.count() // _HASHES_PER_SLOT + 1
    full_hash = xxhash64(key)
    fingerprint = when(isnull(key), 0).otherwise(shiftright(full_hash, 32).cast("int"))
    fingerprinted = table.withColumns(
        {"slot": pmod(full_hash, lit(num_slots)), "mark": fingerprint}
    )
    key_hash_expr = "shiftleft(slot, 32) + mark AS key_hash"
    hashed = fingerprinted.selectExpr("* EXCEPT (slot, mark)", key_hash_expr)
    candidate_hashes = materialize(
        _find_null_or_duplicate_hashes(fingerprinted, num_slots).selectExpr(
            key_hash_expr
        )
    )
    if candidate_hashes.isEmpty():
        return None
    if EMPLOYEE.natural_key in table.columns:
        return bucketed_lookup(
            hashed, candidate_hashes, "key_hash", EMPLOYEE.natural_key, "semi"
        )
    return skew_safe_join(hashed, candidate_hashes, "key_hash", how="semi")


def _find_null_or_duplicate_hashes(
    fingerprinted: DataFrame, num_slots: int
) -> DataFrame:
    """Return one row per ``slot`` and ``mark`` where the fingerprint is 0 or repeats in the slot.

    Nearly all fingerprints are unique, so they are shuffled as arrays, at less than half the cost
    of rows. Only a heavily duplicated key can skew a slot, in which case fingerprints are counted
    instead of collected into arrays.
    """
    slot_sizes = coalesce_to_cores(fingerprinted).groupBy("slot").count()
    if num_slots > 1 and slot_sizes.filter(f"count > {2 * _HASHES_PER_SLOT}").count():
        return (
            fingerprinted.groupBy("slot", "mark")
            .count()
            .filter("count > 1 OR mark = 0")
        )
    slot_arrays = fingerprinted.groupBy("slot").agg(
        expr("sort_array(collect_list(mark)) AS marks")
    )
    candidates_expr = (
        "filter(marks, (mark, place) -> mark = 0 OR mark = get(marks, place - 1))"
    )
    return slot_arrays.selectExpr(
        "slot", f"explode(array_distinct({candidates_expr})) AS mark"
    )


def _collect_violations(checks: Checks) -> list[Violation]:
    def get_sample_keys(check: DataFrame) -> list[str | None]:
        violating_keys = (
            check.filter("broken").select("offender").distinct().orderBy("offender")
        )
        return [row.offender for row in violating_keys.take(_MAX_REPORTED_KEYS)]

    return [
        Violation(table, rule, row_count, get_sample_keys(checks[table, rule]))
        for table, rule, _, row_count in sorted(
            summarize_checks(checks).filter("violations > 0").collect()
        )
    ]
