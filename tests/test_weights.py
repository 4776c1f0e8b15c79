"""Tests for TF-IDF weights and the rankings built on them: shuffle volume and edge cases."""

import math
from collections import Counter

import pytest
from tests.support import assert_same_rows
from tests.test_shuffle_sizes import (
    create_documents_df,
    generate_long_tail_corpus,
    traffic,
)
from topicloom.operators import retrieval, tfidf
from topicloom.operators.joins import BROADCAST_LIMIT_KEY
from topicloom.runtime import checkpoint, partition_by


def compute_reference_weights(docs):
    """Return ``doc_id, group, term, tf, weight`` rows for ``doc_id, group, terms`` input.

    Rows that share a ``doc_id`` are L2-normalized together.
    """
    doc_freq = Counter(term for *_, terms in docs for term in set(terms or []))
    rows = [
        (doc_id, group, term, tf, tf * math.log2(len(docs) / doc_freq[term]))
        for doc_id, group, terms in docs
        for term, tf in Counter(terms).items()
        if term is not None and doc_freq[term] < len(docs)
    ]
    sq_norms = Counter()
    for doc_id, *_, weight in rows:
        sq_norms[doc_id] += weight**2
    return [(*row, weight / math.sqrt(sq_norms[row[0]])) for *row, weight in rows]


def compute_reference_typicality(docs):
    """Return ``doc_id, group, score, rank`` rows, scored by similarity to the group centroid.

    Each input row is joined to every score for its ``doc_id``. Null IDs and groups contribute no
    scores, and rows without a match default to 0.0.
    """
    centroids, dot_products = Counter(), Counter()
    for _, group, term, _, weight in compute_reference_weights(docs):
        centroids[group, term] += weight
    for doc_id, group, term, _, weight in compute_reference_weights(docs):
        if doc_id is not None and group is not None:
            norm = math.hypot(
                *(total for key, total in centroids.items() if key[0] == group)
            )
            dot_products[doc_id, group] += weight * centroids[group, term] / norm
    scored = [
        (doc_id, group, score)
        for doc_id, group, _ in docs
        for score in [dot for key, dot in dot_products.items() if key[0] == doc_id]
        or [0.0]
    ]
    scored.sort(key=lambda row: (-round(row[2], 9), -1 if row[0] is None else row[0]))
    return [
        (*row, sum(other[1] == row[1] for other in scored[: i + 1]))
        for i, row in enumerate(scored)
    ]


def measure_shuffle_bytes(spark, build_df):
    with traffic(spark) as shuffle_metrics:
        build_df().write.format("noop").mode("overwrite").save()
    return shuffle_metrics.bytes


@pytest.mark.parametrize(
    "limit", [70_000, 64 << 20], ids=["common terms broadcast", "all terms broadcast"]
)
def test_keywords_shuffle_less_than_full_repartition(spark, configure, limit):
    docs = checkpoint(create_documents_df(spark, generate_long_tail_corpus(10_000)))
    model = checkpoint(tfidf.fit_idf(docs))
    configure(BROADCAST_LIMIT_KEY, limit)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: retrieval.document_keywords(tfidf.apply_tfidf(docs, model), 5)
    )
    assert shuffle_bytes < 0.9 * measure_shuffle_bytes(
        spark, lambda: partition_by(docs, "doc_id")
    )


@pytest.mark.parametrize(
    "limit", [0, 1000, 64 << 20], ids=["no terms", "common terms", "all terms"]
)
def test_edge_case_weights_are_independent_of_broadcast_limit(spark, configure, limit):
    # Synthetic test data, including the invalid UTF-8 bytes.
    edge_case_docs = [
        (1, [b"w1", b"twice", b"twice"]),
        (1, [b"w1", b"twice", b"twice"]),
        (None, [b"w2", b"nameless"]),
        (None, [b"w3"]),
        (101, None),
        (102, []),
        (103, [None]),
        (104, [b""]),
        (105, [b"", b"w1", b"", b" ", b"a b"]),
        (106, [b"w1\x1fw2", b"\x1f", b"w1"]),
        (107, [b"w1\x1fw2", None]),
        (108, [b"\xff", b"\xfe", b"w1"]),
    ]
    regular_docs = [
        [term.encode() for term in terms]
        for terms in generate_long_tail_corpus(50, n_terms=30)
    ]
    rows = [
        (doc_id, 0, terms)
        for doc_id, terms in [*enumerate(regular_docs), *edge_case_docs]
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, source bigint, terms array<binary>"
    )
    configure(BROADCAST_LIMIT_KEY, limit)
    result = tfidf.tfidf(docs.withColumn("terms", docs.terms.cast("array<string>")))
    actual = result.withColumn("term", result.term.cast("binary")).collect()
    assert_same_rows([tuple(row) for row in actual], compute_reference_weights(rows))


def test_skewed_groups_with_many_or_long_documents_are_sharded(spark):
    rows = [(i, i % 100, ["term"]) for i in range(600)]
    rows += [(1000 + i, -1, ["term"]) for i in range(200)] + [
        (2000 + i, -2, ["term"] * 50) for i in range(4)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, source bigint, terms array<string>"
    )
    shards = (
        retrieval.with_shards(docs, "source")
        .select("source", *retrieval.SHARD_KEY)
        .distinct()
        .collect()
    )
    assert Counter(row.source for row in shards) == dict.fromkeys(range(100), 1) | {
        -1: 200,
        -2: 4,
    }
