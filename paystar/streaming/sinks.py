"""Streaming sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from paystar.sources.store import Transaction, Store


def append_deduplicated(
    df: DataFrame, dedup_keys: Sequence[str], output_dir: str
) -> DataStreamWriter:
    """Deduplicate on ``dedup_keys`` and append to the Parquet table ``<output_dir>/rows``.

    Exact duplicates are first dropped within each Arrow batch, which needs neither state nor a
    shuffle, so a heavily repeated row does not overload the task that holds its state. The file
    sink's metadata log hides uncommitted micro-batches from readers.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    deduplicated_df = df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(dedup_keys)
    )
    return deduplicated_df.writeStream.format("parquet").options(
        path=f"{output_dir}/rows", checkpointLocation=f"{output_dir}/checkpoint"
    )


def publish_micro_batches(
    df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Commit each micro-batch as one store version, however many tables ``process_batch`` changes.

    The batch ID is committed along with the data. If the job fails after the commit, Spark replays
    that micro-batch, which is detected and not applied twice. The store also records the job's
    checkpoint location, so after a reset the job reads its stream from the beginning.
    """
    if job_name not in store.snapshot().notes:
        with store.publishing(job_name) as txn:
            txn.notes[job_name] = {
                "checkpoint": f"checkpoints/{uuid4().hex}",
                "last_delivery": -1,
            }

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().notes[job_name]["last_delivery"]
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {job_name} is older than what {store.root} holds"
            )
        if batch_id == last_batch_id:
            # Upstream operators only commit their state once the micro-batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.publishing(job_name) as txn:
            process_batch(txn, batch_df)
            txn.notes[job_name]["last_delivery"] = batch_id

    checkpoint_path = f"{store.root}/{store.snapshot().notes[job_name]['checkpoint']}"
    return df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )
