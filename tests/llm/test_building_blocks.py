"""Test word splitting, hashing, sharding and memory-mapped tables against plain Python references."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studylake.llm.arrays import splitmix64, argsort_hashes
from studylake.llm.mapped import ArrayFiles, HashTable, TableFile
from studylake.llm.shards import BLOCKS_SCHEMA, Shards
from studylake.llm.tasks import map_chunks
from studylake.llm.text import Words
from tests.llm.corpus import lower_ascii, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb é\0\n\t 𝒳", max_size=40), min_size=1, max_size=6
)
property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(TEXTS)
def test_word_and_phrase_hashes_match_iff_text_matches(texts):
    words = Words.split(
        pa.array(["skipped", *texts], pa.string())[1:], lower_ascii=True
    )
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == [
        split_words(lower_ascii(t)) for t in texts
    ]
    for size in (1, 2, 3):
        starts, _ = words.windows(size)
        phrases = [tuple(tokens[i : i + size]) for i in starts]
        hashes = words.phrase_hashes(starts, size)
        assert len(set(zip(phrases, hashes))) == len(set(phrases)) == len(set(hashes))


@property_test_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@pytest.mark.parametrize(
    "shards", [Shards(3), Shards(5, hop_bits=2)], ids=["one shuffle", "three shuffles"]
)
def test_routes_each_record_to_its_shard_exactly_once(spark, shards):
    def partition_chunk(chunk):
        ids = chunk["id"].to_numpy()
        return shards.deal(
            shards.of(splitmix64(ids)), [splitmix64(ids), ids, np.zeros_like(ids)]
        )

    def collect_shard(shard, records):
        hashes, ids, zeros = records
        assert (
            (hashes == splitmix64(ids)).all()
            and (shards.of(hashes) == shard).all()
            and not zeros.any()
        )
        return {"shard": [shard], "numbers": [ids.tolist()]}

    blocks_df = map_chunks(
        spark.range(3000).selectExpr("id", "'x' AS text"),
        partition_chunk,
        BLOCKS_SCHEMA,
        chunk_bytes=100,
    )
    actual = shards.reduce(
        blocks_df, collect_shard, "shard int, numbers array<int>"
    ).collect()
    assert sorted(row.shard for row in actual) == list(range(len(shards)))
    assert Counter(record_id for row in actual for record_id in row.numbers) == Counter(
        range(3000)
    )


@pytest.mark.parametrize(
    "shards",
    [Shards(3), Shards(5, hop_bits=3, bundle_bits=3)],
    ids=["single", "in eights"],
)
def test_each_bundle_receives_complete_shards_in_order(spark, shards):
    def partition_chunk(chunk):
        return shards.deal(
            shards.of(splitmix64(chunk["id"].to_numpy())), [chunk["id"].to_numpy()]
        )

    def collect_bundle(bundle, bundle_shards):
        shard_records = [(shard, ids.tolist()) for shard, (ids,) in bundle_shards]
        yield {"bundle": [bundle], "shards": [[shard for shard, _ in shard_records]]}
        yield {"number": [record_id for _, ids in shard_records for record_id in ids]}

    blocks_df = map_chunks(
        spark.range(3000).selectExpr("id", "'x' AS text"),
        partition_chunk,
        BLOCKS_SCHEMA,
        chunk_bytes=100,
    )
    actual = shards.reduce_bundles(
        blocks_df, collect_bundle, "bundle int, shards array<int>, number int"
    ).collect()
    expected = np.arange(len(shards)).reshape(len(shards.bundles), -1).tolist()
    assert sorted(
        (row.bundle, row.shards) for row in actual if row.number is None
    ) == list(enumerate(expected))
    assert Counter(row.number for row in actual if row.bundle is None) == Counter(
        range(3000)
    )


@pytest.mark.parametrize(
    ("gigabytes", "n_shards", "n_files"),
    [(0.5, 128, 32), (3, 512, 32), (27, 4096, 256)],
)
def test_sharding_increases_file_size_before_file_count(
    spark, gigabytes, n_shards, n_files
):
    shards = Shards.for_text(spark, int(gigabytes * 2**30))
    assert (len(shards), len(shards.bundles)) == (n_shards, n_files)


@pytest.mark.parametrize(
    "shards", [Shards(2), Shards(5, bundle_bits=3)], ids=["single", "in eights"]
)
@pytest.mark.parametrize("key_bits", [32, 64])
@pytest.mark.parametrize("size", [1, 5, 20_000])
def test_hash_table_lookup_matches_only_stored_keys(tmp_path, shards, key_bits, size):
    hashes = np.sort(splitmix64(np.arange(size)))
    bundle_ids = np.unique(shards.bundles.of(hashes)).tolist()
    table = HashTable(
        ArrayFiles(f"file:{tmp_path}", len(bundle_ids)), shards, 2, key_bits
    )
    for bundle in bundle_ids:
        table_file = TableFile(table)
        for shard in np.unique(shards.of(hashes[shards.bundles.of(hashes) == bundle])):
            shard_keys = hashes[shards.of(hashes) == shard]
            table_file.add(
                shard_keys,
                [
                    shard_keys % np.uint64(1000) + np.uint64(1),
                    shard_keys >> np.uint64(20),
                ],
            )
        table.files.write(bundle, table_file.arrays())
    lookup_keys = splitmix64(np.arange(size + 3000) // 2 * 2)
    rows, index = table.lookup(lookup_keys)
    stored_keys = set(hashes.tolist())
    assert rows[index].tolist() == [
        [key % 1000 + 1, key >> 20] if key in stored_keys else [0, 0]
        for key in lookup_keys.tolist()
    ]
    assert not table.files.mapped(bundle_ids[0])["keys"].flags.writeable


def test_missing_array_files_raise_error(tmp_path):
    with pytest.raises(FileNotFoundError, match="shared by all executors"):
        ArrayFiles(f"file:{tmp_path}", 2).numbers()
