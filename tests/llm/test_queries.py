"""Query tests on sample and empty tables. The pipeline tests cover empty input for the remaining queries."""

import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import test_substring_dedup
from tests.llm.corpora import collect_by_id
from tests.support import group_rows, read_rows
from topicloom.llm import queries, queries_sql
from topicloom.llm.tables import read_table, resolve_tokenizer_path

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_rows(data_dir, "documents")
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.link_embeddings, queries_sql.EMBEDDING_COMPONENTS_SQL),
        (queries.link_documents, queries_sql.DOCUMENT_COMPONENTS_SQL),
        (queries.report_contamination, queries_sql.CONTAMINATION_SQL),
    ],
    ids=["embeddings", "documents", "contamination"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql).arrow())
    actual = query(spark, data_dir).toArrow()
    sort_key = expected.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def test_link_documents_counts_all_links(spark, tmp_path):
    shared_prefix = " ".join(f"word{number}" for number in range(50))
    table = pa.table(
        {
            "doc_id": [1, 2, 3, 4],
            "text": [
                f"{shared_prefix} a",
                f"{shared_prefix} b",
                f"{shared_prefix} c",
                "alone",
            ],
        }
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = collect_by_id(queries.link_documents(spark, str(tmp_path)))
    assert {doc_id: row["n_links"] for doc_id, row in actual.items()} == {
        1: 2,
        2: 2,
        3: 2,
        4: 0,
    }


def test_scan_secrets_redacts_only_assigned_tokens(spark, data_dir, texts):
    actual = collect_by_id(queries.scan_secrets(spark, data_dir))
    expected = {
        doc_id: re.subn('(?i)(?<=")[0-9a-f]{40}(?=")', "[SECRET]", text)
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["text"], row["n_secrets"]) for doc_id, row in actual.items()
    } == expected


def test_token_checksums_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    offset = 0
    actual = collect_by_id(
        queries.store_token_ids(spark, data_dir).drop("stored_bytes")
    )
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert actual[doc_id] == {
            "start": offset,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        offset += len(ids)


def test_piece_digests_match_sentencepiece(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    actual = collect_by_id(queries.round_trip_pieces(spark, data_dir))
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_eos=True)
        expected = [
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        ]
        assert list(actual[doc_id].values()) == expected


def test_chat_digests_match_input_turns(spark, data_dir):
    result_df = queries.compute_chat_digests(
        read_table(spark, data_dir, "conversations")
    )
    actual = collect_by_id(result_df, "conv_id")
    rows = sorted(read_rows(data_dir, "conversations"), key=lambda row: row["turn"])
    for conv_id, turns in group_rows(rows, "conv_id").items():
        loss_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        assert list(actual[conv_id].values())[:4] == [
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        ]


def test_substring_dedup_digests_match_brute_force(spark, data_dir, texts):
    actual = collect_by_id(queries.report_repeats(spark, data_dir))
    for doc_id, row in test_substring_dedup.brute_force_dedup(texts, 100).items():
        expected = [
            row["n_bytes"],
            row["n_removed"],
            len(row["spans"]),
            sha256(row["kept"]).hexdigest(),
        ]
        assert list(actual[doc_id].values()) == expected


def test_predicts_held_out_quality_without_label_leakage(spark, data_dir, tmp_path):
    labels = read_rows(data_dir, "labels")
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    predictions = collect_by_id(queries.score_quality(spark, data_dir))
    assert all(predictions[row["doc_id"]]["held_out"] for row in held_out)
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out
            ]
        )
        > 0.95
    )

    Path(tmp_path, "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert collect_by_id(queries.score_quality(spark, str(tmp_path))) == predictions


def test_urls_without_matching_rule_are_filtered_by_keyword(spark, data_dir):
    actual = collect_by_id(queries.filter_urls(spark, data_dir), "page_id")
    assert actual.keys() == {row["page_id"] for row in read_rows(data_dir, "pages")}
    for row in (row for row in actual.values() if row["rule"] is None):
        has_blocked_keyword = bool(
            re.search(r"\b(casino|bets|pills|adult|spam|ads)\b", row["host"])
        )
        assert row["verdict"] == ("block" if has_blocked_keyword else "allow")


@pytest.mark.parametrize(
    "query",
    [
        queries.store_token_ids,
        queries.format_chats,
        queries.link_embeddings,
        queries.filter_urls,
        queries.round_trip_pieces,
        queries.report_repeats,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
