import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
)
from topicloom.llm.decontamination import drop_contaminated, find_contamination
from topicloom.operators.joins import BROADCAST_LIMIT_KEY

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(matched_item_ids - {None}),
        "n_hit": len(hit_positions),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


@pytest.mark.parametrize("broadcast_bytes", [600, 1 << 26])
def test_contamination_matches_brute_force(spark, configure, broadcast_bytes):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    rng = random.Random(0)
    passages = [
        generate_random_text(rng, size, 300)
        for size in (1, 2, 3, 4, 5, 12, 13, 14, 40, 40)
    ] + [generate_random_text(rng, 30, 2)]
    items = [
        *enumerate(passages),
        (8, passages[8]),
        (20, passages[9]),
        (None, "Two, words"),
        (21, None),
        (22, "?"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 20_000, 300),
        generate_random_text(rng, 3000, 2),
    ]
    for passage in passages:
        texts += [
            passage,
            passage.upper().replace(" ", "-\n"),
            passage.partition(" ")[2],
            passage.rpartition(" ")[0],
        ]
        texts += [
            f"{generate_random_text(rng, size)} {apply_random_edits(rng, passage, 1)} {passage}"
            for size in (3, 300)
        ]
    texts += [f"{passages[6]} {'filler ' * count}" for count in (247, 248)]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert collect_by_id(result_df.drop("text_hash")) == {
        i: brute_force_contamination(text, items) for i, text in enumerate(texts)
    }


def test_drops_rows_by_text_regardless_of_id(spark):
    rows = [
        (1, "the answer"),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (None, "the answer"),
        (None, None),
    ]
    docs_df = create_documents_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, "The answer!")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert [row[:2] for row in clean_df.orderBy("doc_id").collect()] == [
        rows[5],
        *rows[1:4],
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, {1: "some words"}),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert result_df.select(
        "n_words", "n_hit", "item_ids", "contaminated"
    ).collect() == [(2, 0, [], False)]
