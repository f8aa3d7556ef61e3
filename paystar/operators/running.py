"""Running aggregates, exact ranks and exact quantiles over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, zeroifnull

# Yearly amounts stay below ten million, so there are at most 2,000 blocks of this width.
_AMOUNT_BLOCK_WIDTH = 10_000


@dataclass(frozen=True)
class Ordering:
    """Partitioning and sort order for running aggregates over the preceding rows of a group.

    A plain window processes each group in a single task. With ``block`` set, each block of a group
    is windowed separately, and a second window over the block totals combines the results.

    Attributes:
        by: Grouping columns. Must not contain nulls.
        order: Columns that sort each group in ascending order.
        block: Expression that splits a group into blocks. Must be non-null and non-decreasing in
            the sort order. Use ``None`` for groups that are known to be small.
    """

    by: Sequence[str]
    order: Sequence[str]
    block: Column | None

    def sum_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum ``<name>_before`` and the group total ``<name>_overall``.

        The running sum excludes the current row, so it is 0 in the first row of a group.
        """
        return self._accumulate(
            df,
            name,
            value,
            F.sum,
            lambda partial, offset: zeroifnull(partial) + zeroifnull(offset),
        )

    def max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum ``<name>_before`` and the group maximum ``<name>_overall``.

        The running maximum excludes the current row, so it is null in the first row of a group.
        """
        return self._accumulate(df, name, value, F.max, greatest)

    def _accumulate(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        before_col = f"{name}_before"
        overall_col = f"{name}_overall"
        group_window = Window.partitionBy(*self.by)
        if self.block is None:
            running_agg = aggregate(value).over(
                _preceding_rows_window(self.by, self.order)
            )
            return df.withColumns(
                {
                    before_col: combine(running_agg, lit(None)),
                    overall_col: aggregate(value).over(group_window),
                }
            )
        blocked_df = df.withColumn("_block", self.block)
        block_keys = [*self.by, "_block"]
        block_totals = blocked_df.groupBy(*block_keys).agg(
            aggregate(value).alias("_total")
        )
        block_offsets = block_totals.select(
            *block_keys,
            aggregate("_total")
            .over(_preceding_rows_window(self.by, ["_block"]))
            .alias("_carried"),
            aggregate("_total").over(group_window).alias(overall_col),
        )
        running_agg = aggregate(value).over(
            _preceding_rows_window(block_keys, self.order)
        )
        combined = blocked_df.join(block_offsets, block_keys, "left").withColumn(
            before_col, combine(running_agg, col("_carried"))
        )
        return combined.drop("_block", "_carried")


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def compute_amount_positions(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute the position of each distinct amount within its group.

    Returns the amount's frequency (``copies``), the number of rows with a lower amount
    (``smaller``) and the ``group_size``. Rows with a null amount or grouping column are dropped.
    Ties are aggregated before sorting, so only distinct amounts are shuffled.
    """
    non_null_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*group_cols, amount_col))
    )
    counts = non_null_df.groupBy(*group_cols, amount_col).agg(
        expr("count(*) AS copies")
    )
    ordering = Ordering(
        group_cols, [amount_col], expr(f"floor({amount_col} / {_AMOUNT_BLOCK_WIDTH})")
    )
    return ordering.sum_before(counts, "rows", col("copies")).withColumnsRenamed(
        {"rows_before": "smaller", "rows_overall": "group_size"}
    )


def amount_at_position(amount_col: str, position: str) -> Column:
    """Return an aggregate expression that selects the amount at a 1-based position.

    Apply it to the output of :func:`compute_amount_positions`. ``position`` is a SQL expression
    and may reference ``group_size``. Fractional positions are rounded up.
    """
    return expr(f"min(if(smaller + copies >= {position}, {amount_col}, NULL))")
