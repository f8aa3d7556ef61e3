"""Write pages to deterministic, sharded WARC archives and read them back.

Records are range-partitioned by id into shards of roughly equal size. Shard boundaries depend only
on the data, not on its partitioning or the cluster. Tasks write to temporary files and rename them
on completion. Spark commits a manifest of the archive's files last, so orphaned files from failed
or retried tasks are never listed or read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    first,
    floor,
    get,
    isnull,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystar.llm import warc_files
from paystar.llm.arrays import split_batches_by_size
from paystar.llm.frames import (
    json_literal,
    checkpoint_to_storage,
    text_digest,
    utf8_bytes,
)
from paystar.operators.relational import skew_safe_join
from paystar.sources.folders import Folder, materialize

_MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, first_id long, last_id long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, file string, offset long"
)
# Approximate header overhead per record.
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing an archive.

    Attributes:
        date: Capture time written to every record, in UTC.
        min_revisit_bytes: Minimum size at which identical payloads are deduplicated.
        shard_bytes: Target uncompressed bytes written per task.
        max_shards: Maximum shard count, beyond which shards grow instead. Bounds the number of ids
            collected to the driver.
        max_file_bytes: Maximum compressed file size. Only a single-record file may exceed it.
    """

    date: datetime = datetime(1970, 1, 1)
    min_revisit_bytes: int = 0
    shard_bytes: int = 16 << 20
    max_shards: int = 20_000
    max_file_bytes: int = 1_000_000_000


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to ``folder`` and return the file manifest.

    Among rows with identical payloads, one row with the smallest id becomes a response record and
    the rest become revisit records, even if they share that id. A row with a null id is always a
    response. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and invalid
    URI characters are percent-encoded. Other columns are ignored. Empty input produces an empty
    manifest.

    Args:
        pages: Pages to archive.
        folder: Output folder, which must not already contain an archive. Executors access it
            through PyArrow file systems.
        layout: Capture date, and shard and file sizes.
        id_col: Name of the integer id column.
        url_col: Name of the URL column.
        html_col: Name of the text payload column.
    """
    spark = pages.sparkSession
    records_df = pages.select(
        col(id_col).cast("long").alias("page_id"),
        text_digest(html_col).alias("digest"),
        utf8_bytes(url_col).alias("url"),
        utf8_bytes(html_col).alias("payload"),
    )
    metadata_df = materialize(
        records_df.withColumn("size", length("payload")).drop("payload")
    )
    boundaries = _compute_shard_boundaries(metadata_df, layout)
    sorted_df = _sort_into_shards(
        records_df,
        checkpoint_to_storage(_find_revisits(metadata_df, layout)),
        boundaries,
    )
    files_uri = _resolve_folder_uri(spark, f"{folder}/files")
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    date = f"{layout.date:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_size(batches, "payload", _BATCH_BYTES)
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = warc_files.write_shard(
                files_uri, shard, shard_rows, date, layout.max_file_bytes
            )
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file, with its shard, size, checksum, record count and id range.

    Raises:
        FileNotFoundError: The folder does not contain a committed archive.
    """
    if not Folder(spark, f"{folder}/manifest").holds("_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read the records of an archive written by :func:`write_warc`, verifying all digests.

    Returns ``page_id``, ``url``, ``record_type``, the id that a revisit ``refers_to``, the size and
    base32 SHA-1 of the full payload, ``file`` and ``offset``. If ``payloads`` is true, the
    ``payload`` of each response is included. Files are streamed, and a corrupt file fails the read.
    """
    manifest_df = read_manifest(spark, folder)
    schema_ddl = f"{_RECORD_SCHEMA}, payload binary" if payloads else _RECORD_SCHEMA
    files_uri = _resolve_folder_uri(spark, f"{folder}/files")
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in warc_files.read_file(files_uri, entry):
                rows.append(row)
                buffered_bytes += row["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema_ddl
    )


def _find_revisits(metadata_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return pages with duplicate payloads, each paired with the payload's first occurrence."""
    eligible_df = metadata_df.where(
        f"page_id IS NOT NULL AND size >= {layout.min_revisit_bytes}"
    )
    first_pages_df = eligible_df.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("first"), count("*").alias("copies")
    )
    duplicates_df = skew_safe_join(
        eligible_df, first_pages_df.where("copies > 1"), "digest"
    )
    return duplicates_df.select("page_id", "digest", "first")


def _compute_shard_boundaries(
    metadata_df: DataFrame, layout: ArchiveLayout
) -> list[int]:
    """Return shard boundary ids, evenly spaced in a hash-based sample weighted by record size."""
    record_bytes = col("size") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = min(math.ceil(total_bytes / layout.shard_bytes), layout.max_shards)
    if num_shards <= 1:
        return []
    stride = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    sample_weight = floor(
        (pmod(xxhash64("page_id", "digest"), lit(stride)) + record_bytes) / stride
    )
    sampled_df = (
        metadata_df.select("page_id", sample_weight.alias("draws"))
        .dropna()
        .where("draws > 0")
    )
    sample = sorted(sampled_df.groupBy("page_id").sum("draws").collect())
    boundaries, shard_weight = [], 0
    for page_id, weight in sample:
        if (
            shard_weight >= _SAMPLES_PER_SHARD
            and len(boundaries) + 1 < layout.max_shards
        ):
            boundaries.append(page_id)
            shard_weight = 0
        shard_weight += weight
    return boundaries


def _shard_index(boundaries: list[int]) -> Column:
    """Find each id's shard by binary search. Rows with a null id are hashed by payload digest."""
    boundary_array = json_literal(boundaries, "array<long>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance_search(position: Column, step: Column) -> Column:
        boundary = get(boundary_array, position + step - 1)
        return when(boundary <= col("page_id"), position + step).otherwise(position)

    hash_shard = pmod(F.hash("digest"), lit(len(boundaries) + 1))
    range_shard = aggregate(lit(steps), lit(0), advance_search)
    return when(isnull("page_id"), hash_shard).otherwise(range_shard)


def _sort_into_shards(
    records_df: DataFrame, revisits_df: DataFrame, boundaries: list[int]
) -> DataFrame:
    """Partition and sort records by shard, and add the revisit target of each duplicate.

    Revisit metadata is unioned with the records and sorts just before the record it describes.
    A join would shuffle the payloads a second time.
    """
    combined_df = records_df.unionByName(revisits_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "shard", _shard_index(boundaries)
    ).repartitionById(len(boundaries) + 1, "shard")
    page_window = Window.partitionBy("shard", "page_id", "digest").orderBy("url")
    running_window = page_window.rowsBetween(Window.unboundedPreceding, 0)
    annotated_df = combined_df.withColumns(
        {
            "first": first("first").over(running_window),
            "copy": count("url").over(running_window),
        }
    )
    return annotated_df.where("payload IS NOT NULL").selectExpr(
        "shard",
        "page_id",
        "copy",
        "url",
        "payload",
        "if(first.page_id < page_id OR copy > 1, first.page_id, NULL) AS refers_to",
        "first.url AS refers_to_url",
    )


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, with a scheme PyArrow can resolve on any node."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified_path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        path
    )
    return re.sub("^s3[an]:", "s3:", qualified_path.toUri().toASCIIString())
