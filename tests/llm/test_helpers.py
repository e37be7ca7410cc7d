"""Tests for word hashing, hash arrays and prefix sums."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from roadbeat.llm import hash_arrays
from roadbeat.llm.hash_arrays import HashArrays
from roadbeat.llm.prefix_sums import assign_ordered_blocks, with_exclusive_prefix_sum
from roadbeat.llm.words import tokenize_and_hash
from tests.llm.made_up import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé😀\0\x1f\xa0 \t\n\v\f\r", max_size=60), min_size=1
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = tokenize_and_hash(pa.array(texts, pa.string()))
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("remote", [False, True])
def test_saved_hash_arrays_match_only_stored_keys(
    spark, tmp_path, monkeypatch, size, whole_keys, remote
):
    if remote:
        filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(hash_arrays, "locate", lambda uri: (filesystem, "arrays"))
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size + 1000, np.uint64)
    columns = [
        rng.integers(1, upper_bound, size, np.uint64) for upper_bound in (3, 2**40)
    ]
    HashArrays.build(keys[:size], columns, whole_keys).save(
        uri := (tmp_path / "a b").as_uri()
    )
    result = HashArrays.open(uri).lookup(keys)
    assert (result[:size] == np.column_stack(columns)).all() and not result[size:].any()


def test_prefix_sum_carries_across_blocks_of_hot_key(large_cluster):
    df = large_cluster.range(900).selectExpr(
        "id", "IF(id < 800, 'hot', 'cold') AS kind"
    )
    blocks = assign_ordered_blocks(df, "kind", ["id"])
    result = with_exclusive_prefix_sum(
        blocks, "kind", ["id"], F.col("id"), "before"
    ).collect()
    assert len({row.block for row in result if row.kind == "hot"}) == 3
    assert {row.id: row.before for row in result} == {
        row_id: sum(range(0 if row_id < 800 else 800, row_id)) for row_id in range(900)
    }
