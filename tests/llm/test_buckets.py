"""Test that packed records reach their buckets intact through both shuffle paths."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.buckets import BucketSpec, VarintSerializer, reduce_buckets
from halfstar.llm.key_filter import build_bloom_filter
from tests.support import assert_same_rows

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2**22)


@given(st.lists(st.tuples(INTEGERS, INTEGERS), min_size=1))
def test_varint_serializer_round_trips_any_int64(rows):
    packed = VarintSerializer(2).pack(np.array(rows, np.int64).view(np.uint8))
    assert list(map(tuple, VarintSerializer(2).unpack(packed).view(np.int64))) == rows


@pytest.mark.parametrize("lanes", [50, 4])
def test_each_bucket_is_reduced_once_with_all_its_records(spark, lanes):
    def emit(batches):
        return ((batch["id"].to_numpy(), batch["id"].to_numpy()) for batch in batches)

    def reduce(records):
        return {"least": records.min(axis=0), "total": records.sum(axis=0)}

    bucket_spec = BucketSpec(50, lanes, [VarintSerializer(1)])
    schema = "least BIGINT, total BIGINT"
    assert len(bucket_spec.scatter(np.arange(999), np.arange(999))) == lanes
    result_df = reduce_buckets(
        spark.range(0, 5000, 1, 3), bucket_spec, emit, reduce, schema
    )
    assert_same_rows(result_df, [(n, sum(range(n, 5000, 50))) for n in range(50)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr("xxhash64(id) AS key")
    hashes = keys_df.toArrow()["key"].to_numpy()
    match_mask = build_bloom_filter(keys_df.filter("key > 0")).may_hold(hashes)
    assert match_mask[hashes > 0].all() and match_mask[hashes < 0].sum() < 5
