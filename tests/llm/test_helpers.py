import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import compute_expected_components, create_documents_df
from topicloom.llm.components import connected_components
from topicloom.llm.repeats import coalesce_entries, find_duplicate_entries
from topicloom.llm.rows import deduplicate_by_key
from topicloom.llm.texts import Words, build_byte_classes


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \0é", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(
        pa.array(["skipped", *texts], pa.string())[1:], build_byte_classes(b" ")
    )
    expected = [re.findall("[^ ]+", (text or "").replace("A", "a")) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    deduplicated_df = deduplicate_by_key(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_finds_duplicates_within_and_across_batches(spark):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 7, xxhash64(id) % 2000) AS key", "id"
    )
    key_counts = Counter(row.key for row in df.collect())

    def extract_entries(batches):
        return ([np.asarray(column) for column in batch.columns] for batch in batches)

    actual = find_duplicate_entries(df, extract_entries, ["key", "id"], 3000).collect()
    assert sorted(actual) == sorted(
        row for row in df.collect() if key_counts[row.key] > 1
    )


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=5), max_size=8), st.integers(1, 12)
)
def test_coalescing_batches_preserves_entries_and_order(batches, min_size):
    coalesced = list(
        coalesce_entries(
            ([np.array(keys, int), -np.array(keys, int)] for keys in batches), min_size
        )
    )
    assert [pair for arrays in coalesced for pair in zip(*arrays)] == [
        (key, -key) for keys in batches for key in keys
    ]
    assert all(min_size <= len(keys) < min_size + 5 for keys, _ in coalesced[:-1])


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200)),
        *((i, i + 1) for i in range(600, 900)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "x bigint, y bigint"), edges_per_task=200
    )
    expected = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(components_df.collect()) == {
        node: row["component_id"] for node, row in expected.items()
    }
