import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_texts,
)
from topicloom.llm.substring_dedup import (
    MAX_RUNS_PER_BUCKET,
    remove_duplicate_substrings,
)
from topicloom.llm.suffixes import compute_bucket_pointers
from topicloom.operators.joins import BROADCAST_LIMIT_KEY


def brute_force_dedup(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        results[doc_id] = {
            "n_bytes": len(data),
            "n_removed": sum(removal_mask),
            "spans": [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"\1+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return results


@pytest.mark.parametrize(
    ("length", "bucket_runs", "broadcast_bytes"),
    [(100, MAX_RUNS_PER_BUCKET, 1 << 26), (100, 3, 600), (13, 9, 1 << 26)],
)
def test_substring_dedup_matches_brute_force(
    spark, configure, length, bucket_runs, broadcast_bytes
):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    texts = generate_overlapping_texts()
    assert collect_by_id(
        remove_duplicate_substrings(
            create_documents_df(spark, texts), length, bucket_runs
        )
    ) == brute_force_dedup(texts, length)


def test_respects_document_boundaries_and_drops_duplicate_and_null_ids(spark):
    rows = [
        (1, "01234"),
        (2, "56789"),
        (3, "0123456789"),
        (3, "0123456789"),
        (4, "x01234567y"),
        (None, "z"),
    ]
    actual = collect_by_id(
        remove_duplicate_substrings(create_documents_df(spark, rows), length=8)
    )
    assert [actual[doc_id]["kept"] for doc_id in sorted(actual)] == [
        b"01234",
        b"56789",
        b"0123456789",
        b"xy",
    ]


@settings(deadline=None)
@given(st.text("ab", max_size=200), st.integers(4, 21))
def test_bucket_pointers_preserve_lexicographic_suffix_order(text, depth):
    pointers = compute_bucket_pointers(
        text.encode(), np.array([len(text)]), np.zeros(1), depth
    )
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    ranks = [
        np.unique(keys, return_inverse=True)[1].tolist()
        for keys in (windows, pointers[: len(windows)])
    ]
    assert ranks[0] == ranks[1]
