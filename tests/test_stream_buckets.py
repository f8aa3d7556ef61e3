"""Tests for streaming upserts into a bucketed dimension."""

from __future__ import annotations

from paystar import EMPLOYEE
from paystar.sources.buckets import BucketSpec
from paystar.streaming.history import build_incoming_versions, upsert_versions
from tests.support import row_multiset
from tests.test_scale import get_shuffled_columns


def test_incoming_versions_are_shuffled_once(awkward, loaded_store):
    existing_df = loaded_store[EMPLOYEE.table]
    buckets = BucketSpec(EMPLOYEE.natural_key, 3)
    incoming_df = build_incoming_versions(
        awkward.staging_rules(EMPLOYEE).good_rows(awkward.staged(EMPLOYEE))
    )
    history = buckets.deal(
        upsert_versions(existing_df, incoming_df, buckets)
    ).sortWithinPartitions(buckets.key)
    assert len(get_shuffled_columns(history)) == 1
    assert row_multiset(history) == row_multiset(
        upsert_versions(existing_df, incoming_df)
    )
