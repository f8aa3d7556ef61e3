"""Staging tables that hold batches until they are merged.

Each batch is stored in its own partition directory, so it can be archived without being rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from paystar.concurrency import run_concurrently
from paystar.schema import Dimension, to_ddl
from paystar.sources.store import Transaction, Snapshot, Store

_DEFAULTS = {"commission_pct": 0}
_LABEL_FORMAT = "%Y%m%d%H%M%S"


def stage(store: Store, batches: Mapping[Dimension, DataFrame]) -> None:
    """Append rows to the staging tables. Rows with the same ``batch_at`` form a batch.

    Rows are not validated at this point, and extra columns are ignored. A missing commission
    column defaults to 0, and any other missing column to null.
    """
    with store.publishing("stage") as draft:
        run_concurrently(
            store.spark, [partial(add_batches, draft, *b) for b in batches.items()]
        )


def clear_staging(store: Store, dimension: Dimension) -> None:
    """Archive all rows of a staging table without merging them, preserving its schema."""
    with store.publishing("clear_staging") as draft:
        archive_batches(draft, dimension)


def add_batches(draft: Transaction, dimension: Dimension, rows: DataFrame) -> None:
    """Append to the dimension's staging table. A row without ``batch_at`` fails the write."""
    defaults = {
        name: lit(value)
        for name, value in _DEFAULTS.items()
        if name not in rows.columns
    }
    typed_df = rows.withColumns(defaults).to(
        StructType.fromDDL(to_ddl(dimension.staging_columns))
    )
    partition_value = expr("""if(extract(SECOND FROM batch_at) % 1 = 0,
              translate(CAST(batch_at AS string), '-: ', ''),
              raise_error('every staged row needs a batch_at in whole seconds'))""")
    draft.append(dimension.staging_table, typed_df, partition_value)
    if dimension.archive_table not in draft:
        draft.create(dimension.archive_table, dimension.staging_columns)


def list_pending_batches(snapshot: Snapshot, dimension: Dimension) -> list[datetime]:
    """Return the sorted timestamps of the dimension's staged batches, without reading any rows."""
    table = dimension.staging_table
    partition_dirs = snapshot.folders(table) if table in snapshot else []
    return sorted(
        {
            datetime.strptime(name.rpartition("=")[2], _LABEL_FORMAT)
            for name in partition_dirs
        }
    )


def archive_batches(
    draft: Transaction, dimension: Dimension, batch_at: datetime | None = None
) -> None:
    """Move the given batch, or all batches by default, from staging to the archive table."""
    partition_value = None if batch_at is None else batch_at.strftime(_LABEL_FORMAT)
    draft.move(dimension.staging_table, dimension.archive_table, partition_value)
