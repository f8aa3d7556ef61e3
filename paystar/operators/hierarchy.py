"""Traversal of reporting hierarchies of any depth, including orphaned and cyclic paths.

Paths are traversed by pointer jumping. Each manager's row holds aggregates over a path segment
starting at that manager, and the next id after the segment (``ahead``). A *hop* appends that id's
segment. Each pass makes three hops, so segments grow fourfold: three passes cover 64 levels and ten
cover a million. Each pass is materialized to the shared folder, which truncates the query plan and
survives executor loss.

Only managers are traversed. Other employees are joined at the end, one level below their manager.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from paystar.operators.relational import skew_safe_join
from paystar.operators.running import Ordering
from paystar.sources.folders import materialize

_HOPS_PER_PASS = 3

# Maps each aggregate column to two SQL expressions: its initial value for a single manager, and its
# merged value after a hop, where ``next`` holds the aggregates of the appended segment.
_PathAggregates = Mapping[str, tuple[str, str]]

# A path that reaches its lowest id a second time has traversed a full cycle, and that id is the
# lowest in the cycle.
_PATH_SUMMARY_AGGREGATES: _PathAggregates = {
    "ahead": ("manager_id", "next.ahead"),
    "size": ("1L", "size + next.size"),
    "top_id": ("employee_id", "next.top_id"),
    "is_rooted": ("manager_id IS NULL", "next.is_rooted"),
    "lowest": ("employee_id", "least(lowest, next.lowest)"),
    "to_lowest": ("0L", "if(next.lowest < lowest, size + next.to_lowest, to_lowest)"),
    "cycle_id": (
        "CAST(NULL AS bigint)",
        "coalesce(cycle_id, next.cycle_id, if(next.lowest = lowest, lowest, NULL))",
    ),
}

# A path is complete as soon as a hop revisits an employee who is already on it.
_ANCESTOR_AGGREGATES: _PathAggregates = {
    "ahead": ("manager_id", "if(arrays_overlap(line, next.line), NULL, next.ahead)"),
    "line": ("array(employee_id)", "array_union(line, next.line)"),
}


class OrgChart:
    """The hierarchy defined by ``manager_id`` over a table with one row per ``employee_id``.

    An edge is followed only if the manager exists in the table. The input is materialized once,
    so pass only the columns that are needed.
    """

    def __init__(self, employees: DataFrame) -> None:
        self._staff = materialize(employees)

    def levels(self) -> DataFrame:
        """Return each employee's root (``top_id``), ``depth`` below it and path ``status``.

        The status is ``rooted`` if the root has no manager, ``orphaned`` if the root's manager is
        unknown, and ``cyclic``, with null root and depth, if the path leads into a cycle.
        """
        paths = self._routes[-1].selectExpr(
            "employee_id AS manager_id", *_PATH_SUMMARY_AGGREGATES
        )
        return skew_safe_join(self._staff, paths, "manager_id", how="left").selectExpr(
            "employee_id",
            "if(cycle_id IS NULL, coalesce(top_id, employee_id), NULL) AS top_id",
            "if(cycle_id IS NULL, CAST(coalesce(size, 0) AS int), NULL) AS depth",
            """CASE WHEN cycle_id IS NOT NULL THEN 'cyclic'
                    WHEN coalesce(is_rooted, manager_id IS NULL) THEN 'rooted'
                    ELSE 'orphaned' END AS status""",
        )

    def cycles(self) -> DataFrame:
        """Return each cycle member with the cycle's lowest id, length and headcount below it."""
        team_sizes = self._staff.groupBy(col("manager_id").alias("employee_id")).count()
        cyclic_paths = (
            self._routes[-1]
            .filter("cycle_id IS NOT NULL")
            .join(team_sizes, "employee_id")
        )
        cycle_sizes = cyclic_paths.groupBy("cycle_id").agg(
            expr("CAST(count(DISTINCT ahead) AS int) AS cycle_length"),
            expr("sum(count) - count(DISTINCT ahead) AS staff_below"),
        )
        return skew_safe_join(self._members(), cycle_sizes, "cycle_id").select(
            "employee_id", "manager_id", "cycle_id", "cycle_length", "staff_below"
        )

    def bridge(self) -> DataFrame:
        """Pair every employee with themselves and each ancestor, at the shortest ``distance``.

        Each path is held in a single row. A path of n employees yields n(n + 1) / 2 output rows, so
        the bridge table itself would become infeasible long before such a row grew large.
        """
        paths = self._climb(_ANCESTOR_AGGREGATES, "ahead IS NOT NULL")[-1]
        manager_paths = paths.selectExpr("employee_id AS manager_id", "line")
        ancestors = skew_safe_join(
            self._staff, manager_paths, "manager_id", how="left"
        ).selectExpr(
            "employee_id",
            "posexplode(array_union(array(employee_id), coalesce(line, array())))",
        )
        return ancestors.selectExpr(
            "col AS manager_id", "employee_id", "pos AS distance"
        )

    def subtree_totals(self, amount_column: str) -> DataFrame:
        """Roll up each manager's direct and indirect reports: ``staff``, ``levels`` and ``total``.

        Only aggregates are propagated upwards. Managers are never joined to all their descendants,
        so the cost stays near linear regardless of depth.
        """
        cycle_members = self._members()
        non_members = self._staff.join(
            cycle_members, "employee_id", "left_anti"
        ).selectExpr(
            "employee_id", "manager_id", f"coalesce({amount_column}, 0) AS own"
        )
        direct_reports = non_members.selectExpr(
            "manager_id AS employee_id", "1L AS staff", "1L AS levels", "own AS total"
        )
        propagated_totals = self._hand_up(_sum_subtrees(direct_reports))

        # Totals that reached a cycle kept propagating around it. Aggregating one more step from
        # non-members gives each member only its off-cycle subtrees, and leaves the rest unchanged.
        acyclic_totals = materialize(
            _sum_subtrees(
                non_members.join(propagated_totals, "employee_id", "left").selectExpr(
                    "manager_id AS employee_id",
                    "1 + coalesce(staff, 0) AS staff",
                    "1 + coalesce(levels, 0) AS levels",
                    "own + coalesce(total, 0) AS total",
                )
            )
        )
        member_amounts = cycle_members.join(
            self._staff.drop("manager_id"), "employee_id"
        )
        member_totals = _aggregate_cycle_subtrees(
            member_amounts.withColumnRenamed(amount_column, "own"), acyclic_totals
        )
        manager_totals = acyclic_totals.join(
            self._routes[-1], "employee_id", "left_semi"
        )
        all_totals = manager_totals.join(
            cycle_members, "employee_id", "left_anti"
        ).unionByName(member_totals)
        return all_totals.filter("staff > 0").selectExpr(
            "employee_id AS manager_id",
            "staff",
            "CAST(levels AS int) AS levels",
            "total",
        )

    @cached_property
    def _routes(self) -> list[DataFrame]:
        return self._climb(
            _PATH_SUMMARY_AGGREGATES, "ahead IS NOT NULL AND cycle_id IS NULL"
        )

    def _hand_up(self, totals: DataFrame) -> DataFrame:
        """Propagate each manager's totals to all ancestors, following the hops of each pass."""
        for pass_index, paths in enumerate(self._routes):
            levels_per_hop = (_HOPS_PER_PASS + 1) ** pass_index
            propagated = totals.join(
                paths.select("employee_id", "stops"), "employee_id"
            ).selectExpr(
                "posexplode(stops) AS (hops, employee_id)", "staff", "levels", "total"
            )
            adjusted_levels = col("levels") + col("hops") * levels_per_hop
            totals = _sum_subtrees(propagated.withColumn("levels", adjusted_levels))
        return totals

    def _members(self) -> DataFrame:
        """Return the path summaries of employees who are members of a cycle.

        All cyclic paths have advanced the same number of steps and now end on their cycle. That
        only rotates each cycle, so their ``ahead`` ids are exactly its members.
        """
        cyclic_paths = self._routes[-1].filter("cycle_id IS NOT NULL")
        member_ids = cyclic_paths.selectExpr("ahead AS employee_id").distinct()
        return cyclic_paths.join(member_ids, "employee_id", "left_semi")

    def _climb(
        self, aggregates: _PathAggregates, active_condition: str
    ) -> list[DataFrame]:
        """Extend paths until none matches ``active_condition``; return the state after each pass."""
        manager_ids = self._staff.selectExpr("manager_id AS employee_id").distinct()
        state = self._staff.join(manager_ids, "employee_id", "left_semi").selectExpr(
            "employee_id",
            "manager_id",
            *(f"{init_expr} AS {name}" for name, (init_expr, _) in aggregates.items()),
        )
        passes: list[DataFrame] = []
        while not passes or not state.filter(active_condition).isEmpty():
            state = materialize(_extend_paths(state, aggregates))
            passes.append(state)
        return passes


def _extend_paths(state: DataFrame, aggregates: _PathAggregates) -> DataFrame:
    """Extend unfinished paths by one pass. ``stops`` lists the manager, then each hop's target."""
    segments = state.selectExpr(
        "employee_id AS ahead", f"struct({', '.join(aggregates)}) AS next"
    )
    hop_exprs = [
        f"if(next IS NULL, {'NULL' if name == 'ahead' else name}, {merge_expr}) AS {name}"
        for name, (_, merge_expr) in aggregates.items()
    ]
    initial_paths = state.selectExpr(
        "employee_id", "manager_id", "array(employee_id) AS stops", *aggregates
    )
    active_paths = initial_paths.filter("ahead IS NOT NULL")
    for _ in range(_HOPS_PER_PASS):
        active_paths = skew_safe_join(
            active_paths, segments, "ahead", how="left"
        ).selectExpr(
            "employee_id",
            "manager_id",
            "if(next IS NULL, stops, array_append(stops, ahead)) AS stops",
            *hop_exprs,
        )
    return active_paths.unionByName(initial_paths.filter("ahead IS NULL"))


def _sum_subtrees(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("employee_id").agg(
        expr("sum(staff) AS staff"),
        expr("max(levels) AS levels"),
        expr("sum(total) AS total"),
    )


def _aggregate_cycle_subtrees(
    cycle_members: DataFrame, acyclic_totals: DataFrame
) -> DataFrame:
    """Compute subtree totals for cycle members, covering everyone else on or below the cycle.

    ``reach`` is the distance from a member's deepest off-cycle descendant to the cycle's lowest id.
    Paths from members nearer to that id than the current one wrap around, which adds one cycle
    length (``lap``).
    """
    member_totals = cycle_members.join(
        acyclic_totals, "employee_id", "left"
    ).selectExpr(
        "employee_id",
        "cycle_id",
        "to_lowest",
        "coalesce(own, 0) AS own",
        "1 + coalesce(staff, 0) AS staff",
        "coalesce(total, 0) AS total",
        "to_lowest + coalesce(levels, 0) AS reach",
    )
    member_totals = materialize(member_totals)
    cycle_totals = member_totals.groupBy("cycle_id").agg(
        expr("count(*) AS lap"),
        expr("sum(staff) AS all_staff"),
        expr("sum(own + total) AS all_total"),
    )
    cycle_ordering = Ordering(["cycle_id"], ["to_lowest"], expr("to_lowest DIV 100000"))
    with_max_reach = cycle_ordering.max_before(member_totals, "reach", col("reach"))
    return skew_safe_join(with_max_reach, cycle_totals, "cycle_id").selectExpr(
        "employee_id",
        "all_staff - 1 AS staff",
        "greatest(reach_overall, reach_before + lap) - to_lowest AS levels",
        "all_total - own AS total",
    )
