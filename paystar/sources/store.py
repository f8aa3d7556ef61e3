"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot replace several Parquet directories atomically, but readers must always see a dimension
and the facts that reference it in a consistent state. Data is therefore only written to new
directories, and a small versioned JSON manifest lists the directories that make up each table::

    <root>/tables/<table>/<random id>/part-*.parquet
    <root>/published/<version>.json

Changes become visible to readers only when the next manifest is created. Nothing is overwritten or
deleted, so earlier versions stay readable and a failed job leaves the latest version intact.
A single writer is assumed; a concurrent writer fails if its version number already exists.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, fields, replace
from functools import partial
from typing import Any, TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit

from paystar.concurrency import run_concurrently
from paystar.operators.relational import create_empty_df, union_all
from paystar.schema import EMPLOYEE, Columns, to_ddl
from paystar.sources.buckets import BucketSpec
from paystar.sources.folders import Folder, new_scratch_path

MAX_PATCHES = 32
"""Maximum number of patches a table can accumulate before the next one triggers compaction."""

MAX_PARTS = 256
"""The equivalent limit for appended directories, which bounds the size of a stream's manifest."""

_PATCH_NUMBER_COLUMN = "patch_number"
_LABEL_COLUMN = "part_label"
_LAST_YEAR_COLUMN = "last_year"
_WRITE_OPTIONS = {
    # Most of the data is hexadecimal keys, which Zstandard halves and Snappy cannot compress.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "2",
    # Delta encodings store string lengths separately from the hex digits and shrink sorted IDs.
    "parquet.writer.version": "v2",
    # Pages are compressed independently and by default are capped at 20,000 rows, however small.
    "parquet.page.row.count.limit": "1000000",
    "parquet.page.size": str(4 << 20),
    # Facts are sorted by this key, so delta encoding is smaller than dictionary encoding.
    f"parquet.enable.dictionary#{EMPLOYEE.surrogate_key}": "false",
}


@dataclass(frozen=True)
class _TableEntry:
    """A manifest entry. Patches replace whole rows unless ``patched_columns`` lists a subset.

    If ``latest_year`` is set, that year is partitioned apart from earlier ones and files are sorted.
    """

    columns: Columns
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    patch_key: str | None = None
    patched_columns: Sequence[str] | None = None
    latest_year: int | None = None
    order: Sequence[str] = ()
    bucket_key: str | None = None
    bucket_count: int = 0

    @property
    def buckets(self) -> BucketSpec | None:
        return (
            BucketSpec(self.bucket_key, self.bucket_count) if self.bucket_key else None
        )


@dataclass
class Snapshot:
    """The tables of a store as of one version.

    Attributes:
        version: The number of commits so far; 0 before the first.
        steps: The latest version published by each kind of step.
        notes: Small JSON metadata values that are committed along with the tables.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, _TableEntry] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"version {self.version} of {self.root} has no table {name}")
        table = self.tables[name]
        if not table.patches:
            return self._unpatched(table, table.parts)
        if table.patched_columns is None:
            return self._newest(table, [*table.parts, *table.patches])
        return self._updated(table)

    def folders(self, name: str) -> list[str]:
        """Return the directories that contain the table's data files."""
        table = self.tables[name]
        return [f"{self.root}/{part}" for part in (*table.parts, *table.patches)]

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or ``None`` if it is not bucketed."""
        return self.tables[name].buckets

    def alongside(self, name: str, rows: DataFrame) -> DataFrame:
        """Co-partition ``rows`` with the table, so joins and writes need no further shuffle."""
        return _repartition_if_bucketed(self.tables[name], rows)

    def register_views(self, *names: str) -> None:
        """Register the named tables, or all tables by default, as temp views for ``spark.sql``."""
        for name in names or self.tables:
            self[name].createOrReplaceTempView(name)

    def _updated(self, table: _TableEntry) -> DataFrame:
        """Return the table's rows with the column values from the latest patch for each key."""
        key = table.patch_key
        patched_columns = table.patched_columns
        latest_df = self._newest(table, table.patches)
        updates_df = latest_df.selectExpr(
            key, f"struct({', '.join(patched_columns)}) AS patch"
        )
        update_exprs = {
            name: f"if(patch IS NULL, {name}, patch.{name}) AS {name}"
            for name in patched_columns
        }
        joined_df = self._unpatched(table, table.parts).join(
            _with_bucket_join_hint(table, updates_df), key, "left"
        )
        return joined_df.selectExpr(
            *(update_exprs.get(name, name) for name in table.columns)
        )

    def _newest(self, table: _TableEntry, parts: Sequence[str]) -> DataFrame:
        """Return the rows of ``parts`` that are not superseded by a later patch."""
        read_columns = {**table.columns, _PATCH_NUMBER_COLUMN: "int"}
        key = table.patch_key
        patch_keys_df = self._scan(table, read_columns, table.patches).selectExpr(
            f"{key} AS later_key", f"{_PATCH_NUMBER_COLUMN} AS later_number"
        )
        is_superseded = expr(
            f"{key} = later_key AND coalesce({_PATCH_NUMBER_COLUMN}, -1) < later_number"
        )
        df = self._scan(table, read_columns, parts)
        return df.join(
            _with_bucket_join_hint(table, patch_keys_df), is_superseded, "left_anti"
        ).drop(_PATCH_NUMBER_COLUMN)

    def _unpatched(self, table: _TableEntry, parts: Sequence[str]) -> DataFrame:
        if table.latest_year is None or not parts:
            return self._scan(table, table.columns, parts)
        columns = {**table.columns, _LAST_YEAR_COLUMN: "int"}
        part_groups = [parts] if table.buckets else [[part] for part in parts]
        df = union_all(self._scan(table, columns, group) for group in part_groups)
        # This predicate is always true, but lets Spark prune partitions when filtering on year.
        return df.filter(
            f"year <= {_LAST_YEAR_COLUMN} OR {_LAST_YEAR_COLUMN} IS NULL"
        ).drop(_LAST_YEAR_COLUMN)

    def _scan(
        self, table: _TableEntry, columns: Columns, parts: Sequence[str]
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, columns)
        if table.buckets:
            pattern = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
            return table.buckets.read(
                self.spark, to_ddl(columns), f"{self.root}/{pattern}"
            )
        paths = [f"{self.root}/{part}" for part in parts]
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)


class Transaction(Snapshot):
    """The next, uncommitted version. Its writes are visible only within the transaction.

    Different tables may be written from different threads.
    """

    def create(
        self, name: str, columns: Columns, buckets: BucketSpec | None = None
    ) -> None:
        """Create or replace the table as an empty one with the given schema and bucket spec."""
        bucket_args = (
            {"bucket_key": buckets.key, "bucket_count": buckets.count}
            if buckets
            else {}
        )
        self.tables[name] = _TableEntry(dict(columns), **bucket_args)

    def lay_out_by_year(
        self, name: str, latest_year: int, order: Sequence[str]
    ) -> None:
        """Configure the table to write ``latest_year`` to its own partition and sort each file.

        One partition per year would separate near-identical rows and use far more storage.
        """
        old_entry, df = self.tables[name], self[name]
        self.tables[name] = replace(old_entry, latest_year=latest_year, order=order)
        if old_entry.parts and old_entry.latest_year is None:
            self.replace(name, df)

    def replace(self, name: str, rows: DataFrame, is_dealt: bool = False) -> DataFrame:
        """Overwrite the table with ``rows``, preserving its layout, and return the stored rows.

        Set ``is_dealt`` if ``rows`` are already partitioned by bucket but Spark cannot infer it.
        """
        old_entry = self.tables.get(name, _TableEntry({}))
        table = replace(
            old_entry,
            columns=dict(rows.dtypes),
            patches=(),
            patch_key=None,
            patched_columns=None,
        )
        part = self._write_part(
            name, table, rows if is_dealt else _repartition_if_bucketed(table, rows)
        )
        self.tables[name] = replace(table, parts=[part])
        return self[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def append(
        self, name: str, rows: DataFrame, label: Column | None = None
    ) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the stored rows.

        If ``label`` is given, the output is partitioned by its values, which must be alphanumeric.
        :meth:`move` can later reassign a partition to another table without reading it.
        """
        self.compact(name)
        table = self._widened(name, rows)
        if label is None:
            new_parts = [
                self._write_part(name, table, _repartition_if_bucketed(table, rows))
            ]
        else:
            writer = (
                _repartition_if_bucketed(table, rows)
                .withColumn(_LABEL_COLUMN, label)
                .write.partitionBy(_LABEL_COLUMN)
            )
            part = self._write(name, writer, table.buckets)
            entries = Folder(self.spark, f"{self.root}/{part}").names()
            new_parts = [
                f"{part}/{entry}"
                for entry in entries
                if entry.startswith(_LABEL_COLUMN)
            ]
        self.tables[name] = replace(table, parts=[*table.parts, *new_parts])
        return self._unpatched(table, new_parts)

    def upsert(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Upsert ``rows``, replacing all rows with matching keys, and return the stored rows.

        Only ``rows`` are written, as a patch, so a small change to a large table stays cheap.
        Patches are merged on read with one extra join until :meth:`compact` rewrites the table.
        """
        return self._patch(name, rows, key, None)

    def update(self, name: str, updates_df: DataFrame, key: str) -> None:
        """Update a subset of columns in rows matching ``updates_df``, whose keys must be unique.

        Like :meth:`upsert`, this writes only a patch and does not read the table itself.
        """
        self._patch(
            name,
            updates_df,
            key,
            [column for column in updates_df.columns if column != key],
        )

    def compact(self, name: str) -> None:
        """Rewrite the table into one directory if it has patches or too many unlabelled parts."""
        table = self.tables.get(name, _TableEntry({}))
        is_labelled = any(_LABEL_COLUMN in part for part in table.parts)
        if table.patches or (len(table.parts) >= MAX_PARTS and not is_labelled):
            self.replace(name, self[name])

    def move(self, source: str, target: str, label: str | None = None) -> None:
        """Move all parts of ``source``, or only those appended under ``label``, to ``target``."""
        self.compact(source)
        self.compact(target)
        source_entry = self.tables[source]
        target_entry = self.tables.get(target) or replace(source_entry, parts=[])
        suffix = "" if label is None else f"/{_LABEL_COLUMN}={label}"
        moved_parts = [part for part in source_entry.parts if part.endswith(suffix)]
        remaining_parts = [
            part for part in source_entry.parts if not part.endswith(suffix)
        ]
        self.tables[target] = replace(
            target_entry, parts=[*target_entry.parts, *moved_parts]
        )
        self.tables[source] = replace(source_entry, parts=remaining_parts)

    def clear(self) -> None:
        """Remove all tables, steps and notes from this version."""
        self.tables, self.steps, self.notes = {}, {}, {}

    def _patch(
        self, name: str, rows: DataFrame, key: str, columns: list[str] | None
    ) -> DataFrame:
        table = self.tables[name]
        is_compatible = (table.patch_key, table.patched_columns) == (key, columns)
        if len(table.patches) >= MAX_PATCHES or not is_compatible:
            self.compact(name)
        table = self._widened(name, rows)
        patch_df = _repartition_if_bucketed(table, rows).withColumn(
            _PATCH_NUMBER_COLUMN, lit(len(table.patches))
        )
        part = self._write(name, patch_df.write, table.buckets)
        self.tables[name] = replace(
            table,
            patches=[*table.patches, part],
            patch_key=key,
            patched_columns=columns,
        )
        return self._scan(table, table.columns, [part])

    def _widened(self, name: str, rows: DataFrame) -> _TableEntry:
        """Return the entry with the schema of ``rows`` merged in. Missing columns read as null."""
        table = self.tables.get(name, _TableEntry({}))
        for column, sql_type in rows.dtypes:
            if table.columns.get(column, sql_type) != sql_type:
                raise TypeError(
                    f"{name}.{column} is {table.columns[column]}, not {sql_type}"
                )
        return replace(table, columns={**table.columns, **dict(rows.dtypes)})

    def _write_part(self, name: str, table: _TableEntry, rows: DataFrame) -> str:
        return self._write(
            name, _create_writer(table, rows), table.buckets, table.order
        )

    def _write(
        self,
        name: str,
        writer: DataFrameWriter,
        buckets: BucketSpec | None,
        order: Sequence[str] = (),
    ) -> str:
        part = f"tables/{name}/{uuid4().hex}"
        path = f"{self.root}/{part}"
        writer = writer.options(**_WRITE_OPTIONS)
        if buckets:
            buckets.write(self.spark, writer, path, order)
        else:
            writer.save(path, "parquet")
        return part


def _repartition_if_bucketed(table: _TableEntry, rows: DataFrame) -> DataFrame:
    return table.buckets.deal(rows) if table.buckets else rows


def _with_bucket_join_hint(table: _TableEntry, patches: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if bucketed: a bucket's patches fit in memory, so skip the sort."""
    return patches.hint("shuffle_hash") if table.buckets else patches


def _create_writer(table: _TableEntry, rows: DataFrame) -> DataFrameWriter:
    if table.latest_year is None:
        return rows.write
    last_year = expr(f"if(year < {table.latest_year}, {table.latest_year - 1}, year)")
    rows = rows.withColumn(_LAST_YEAR_COLUMN, last_year)
    # Bucketed writes sort their own files.
    sorted_df = (
        rows
        if table.buckets
        else rows.sortWithinPartitions(_LAST_YEAR_COLUMN, *table.order)
    )
    return sorted_df.write.partitionBy(_LAST_YEAR_COLUMN)


_Version = TypeVar("_Version", bound=Snapshot)


class Store:
    """A directory of published tables. ``root`` defaults to a new path in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/published")

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, or of the latest by default."""
        return self._open(
            Snapshot, self._latest_version() if version is None else version
        )

    @contextmanager
    def publishing(self, step: str) -> Iterator[Transaction]:
        """Open a transaction and commit it only if the block exits without an exception."""
        txn = self._open(Transaction, self._latest_version())
        txn.version += 1
        yield txn
        manifest = {
            "steps": {**txn.steps, step: txn.version},
            "notes": txn.notes,
            "tables": {
                name: asdict(table) for name, table in sorted(txn.tables.items())
            },
        }
        self._manifests.create_text(
            _manifest_name(txn.version), json.dumps(manifest, indent=1)
        )

    def publish(self, step: str, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite ``tables`` in a single transaction and return the new snapshot."""
        with self.publishing(step) as txn:
            txn.replace_all(tables)
        return self.snapshot(txn.version)

    def _open(self, kind: type[_Version], version: int) -> _Version:
        if version == 0:
            return kind(self.spark, self.root)
        manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        field_names = [entry_field.name for entry_field in fields(_TableEntry)]
        tables = {
            name: _TableEntry(
                **{key: table[key] for key in field_names if key in table}
            )
            for name, table in manifest["tables"].items()
        }
        return kind(
            self.spark, self.root, version, tables, manifest["steps"], manifest["notes"]
        )

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._manifests.holds(_manifest_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._manifests.holds(_manifest_name(mid)):
                low = mid
            else:
                high = mid
        return low


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
