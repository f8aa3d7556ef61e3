"""Bucketed Parquet datasets, which Spark can join and group by the bucket key without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from paystar.schema import to_ddl

_HELD_BYTES = 64 << 20
"""Bytes of input that a task buffers before flushing one block per bucket."""

_MIN_BLOCK_BYTES = 16 << 10
"""Block size below which metadata overhead cancels out the compression savings."""

_BUCKET_COLUMN = "_bucket"
_AUTO_SCAN_SETTING = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
_UNION_SETTING = "spark.sql.unionOutputPartitioning"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing scheme that hash-partitions rows by ``key`` into ``count`` buckets."""

    key: str
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. No shuffle occurs if already partitioned so."""
        return rows.repartition(self.count, self.key)

    def deal_compressed(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`deal`, but shuffle wide rows as columnar blocks at under half their size.

        Spark loses track of the output partitioning, so this is best used just before a write.
        """
        if self.count * _MIN_BLOCK_BYTES > _HELD_BYTES:
            return self.deal(rows)

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch["block"]:
                    yield from pq.ParquetFile(block.as_buffer()).iter_batches(
                        use_threads=False
                    )

        blocks_df = _pack_bucket_blocks(rows, self.key, self.count)
        return self.deal(blocks_df).mapInArrow(unpack_blocks, to_ddl(dict(rows.dtypes)))

    def write(
        self,
        spark: SparkSession,
        writer: DataFrameWriter,
        path: str,
        order: Sequence[str] = (),
    ) -> None:
        """Write to a new directory, sorting each file by ``order`` (default: the bucket key)."""
        bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(
            *(order or [self.key])
        )
        with _temporary_table_name(spark) as table_name:
            bucketed_writer.saveAsTable(
                table_name, "parquet", path=_qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, schema: str, path: str) -> DataFrame:
        """Read the directories matching ``path``, partitioned or not, with one task per bucket.

        By default Spark combines many buckets into one task unless a join needs them, causing
        sorts and aggregations to spill. Auto bucketed scan is therefore disabled unless the
        session sets it explicitly.
        """
        if spark.conf.get(_AUTO_SCAN_SETTING, None) is None:
            spark.conf.set(_AUTO_SCAN_SETTING, False)
        # Otherwise Spark 4.1 treats a union of bucketed scans as bucketed and groups incorrectly.
        spark.conf.set(_UNION_SETTING, False)
        location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet"
                " OPTIONS (ignoreInvalidPartitionPaths true)"
                f" CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


def _pack_bucket_blocks(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Serialize rows into per-bucket Parquet ``block`` values, each with its first ``key``."""
    dtypes = dict(rows.dtypes)
    string_encodings = {
        name: "DELTA_LENGTH_BYTE_ARRAY" for name in dtypes if dtypes[name] == "string"
    }

    def encode_block(block: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        pq.write_table(
            block,
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding=string_encodings,
            write_statistics=False,
            store_schema=False,
        )
        first_key = block[key].slice(0, 1).combine_chunks()
        return pa.record_batch(
            {key: first_key, "block": [sink.getvalue().to_pybytes()]}
        )

    def split_by_bucket(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).sort_by(_BUCKET_COLUMN)
        offset = 0
        for num_rows in (
            table[_BUCKET_COLUMN].value_counts().field("counts").to_pylist()
        ):
            yield encode_block(
                table.slice(offset, num_rows).drop_columns(_BUCKET_COLUMN)
            )
            offset += num_rows

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _HELD_BYTES:
                yield from split_by_bucket(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from split_by_bucket(buffer)

    with_bucket_df = rows.withColumn(
        _BUCKET_COLUMN, pmod(F.hash(key), lit(num_buckets))
    )
    return with_bucket_df.mapInArrow(
        pack_blocks, to_ddl({key: dtypes[key], "block": "binary"})
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"spark_catalog.default.paystar_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against its own directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )
