"""Test that fitting and projecting large corpora retains all rare terms with minimal shuffling."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import ExactModel, dense
from tests.test_shuffle_sizes import (
    create_documents_df,
    generate_long_tail_corpus,
    traffic,
)
from topicloom.operators.blocks import FIT_SMALL_BLOCK_SIZE, Block, pack_corpus
from topicloom.operators.joins import BROADCAST_LIMIT_KEY
from topicloom.runtime import checkpoint

N_THEMES = 8


def generate_sparse_themed_corpus(n_docs, seed=0):
    """Generate documents with half their terms from a small per-theme vocabulary and half from a large shared one."""
    rng = random.Random(seed)
    themes = rng.choices(range(N_THEMES), weights=range(12, 4, -1), k=n_docs)
    return [
        [f"t{theme}-{rng.randrange(10)}" for _ in range(20)]
        + [f"r{rng.randrange(3000)}" for _ in range(20)]
        for theme in themes
    ]


def test_block_encodes_term_counts_compactly(spark):
    corpus = [*generate_long_tail_corpus(500), [], ["flood"] * 70_000]
    block = Block(
        pack_corpus(create_documents_df(spark, corpus), FIT_SMALL_BLOCK_SIZE).toArrow()
    )
    terms = block["terms"].to_pylist()
    counts = block.counts()
    assert [Counter(dict(zip(terms, row))) for row in counts.dense()] == [
        Counter(doc) for doc in corpus
    ]
    assert len(block["columns"]) + len(block["counts"]) < 2 * len(counts.values)


def test_pack_corpus_preserves_counts_with_bounded_shuffle_size(spark):
    corpus = [*generate_long_tail_corpus(5000), [], None, ["", "é"]]
    with traffic(spark) as shuffle_metrics:
        blocks = pack_corpus(
            create_documents_df(spark, corpus), FIT_SMALL_BLOCK_SIZE
        ).toArrow()
    counts_by_doc = {}
    for block in (Block(blocks.slice(i, 1)) for i in range(len(blocks))):
        terms = block["terms"].to_pylist()
        for doc, row in zip(block["docs"].to_pylist(), block.counts().dense()):
            counts_by_doc[doc["doc_id"]] = {
                terms[column]: row[column] for column in np.flatnonzero(row)
            }
    assert counts_by_doc == {
        doc_id: Counter(terms) for doc_id, terms in enumerate(corpus)
    }
    assert shuffle_metrics.bytes < 3 * 40 * len(corpus)
