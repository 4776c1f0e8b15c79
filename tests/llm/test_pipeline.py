"""End-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
)
from topicloom.llm.tables import resolve_tokenizer_path

FAKE_SECRET_KEY = "9f2c41d07be3a65810cf4e7a92b3d5c6e8f01a47"


def write_tables(spark, input_dir, texts, labels, benchmark_items):
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return docs_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    high_quality_texts = {i: generate_random_text(rng, 100, 400) for i in range(100)}
    low_quality_texts = {
        i: generate_random_text(rng, 100, 400).replace(" ", " | ")
        for i in range(100, 130)
    }
    benchmark_text = generate_random_text(rng, 20, 400)
    injected_texts = {
        200: high_quality_texts[1],
        201: apply_random_edits(rng, high_quality_texts[2], 1),
        202: f"{generate_random_text(rng, 80, 400)} {benchmark_text}",
        203: f'{generate_random_text(rng, 80, 400)} token = "{FAKE_SECRET_KEY}"',
    }
    rows = [
        *(high_quality_texts | low_quality_texts | injected_texts).items(),
        (3, high_quality_texts[3]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = write_tables(
        spark,
        tmp_path,
        rows,
        [(i, int(i in high_quality_texts)) for i in range(130)],
        [(1, benchmark_text)],
    )

    encoded_row = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .filter("doc_id = 203")
        .first()
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    ids_per_stage = [
        sorted(row.doc_id for row in df.filter("doc_id IS NOT NULL").collect())
        for df in stage_dfs
    ]
    assert ids_per_stage == [
        sorted([*high_quality_texts, 3, *injected_texts]),
        [*high_quality_texts, 202, 203],
        *[[*high_quality_texts, 203]] * 3,
    ]
    assert len({df.filter("doc_id IS NULL").count() for df in stage_dfs}) == 1
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    assert tokenizer.decode(encoded_row.ids) == injected_texts[203].replace(
        FAKE_SECRET_KEY, "[SECRET]"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
