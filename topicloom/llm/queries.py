"""Queries that run each operator on a full table, reducing large outputs to digests for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    length,
    sha2,
    size,
    sort_array,
    struct,
)

from topicloom.llm import chat, tables
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.embedding_dedup import find_embedding_duplicates
from topicloom.llm.jaccard import jaccard_join
from topicloom.llm.secret_scan import redact_secrets
from topicloom.llm.sentence_pieces import round_trip
from topicloom.llm.substring_dedup import remove_duplicate_substrings
from topicloom.llm.tables import read_table
from topicloom.llm.token_store import write_token_store
from topicloom.llm.url_filter import (
    UrlRule,
    Unigrams,
    UrlModel,
    classify_urls,
    url_host,
    extract_visible_text,
    generate_weak_labels,
)
from topicloom.runtime import resolve_output_dir, repartition_if_needed

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials and count the candidates and secrets in each document."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
    redacted = redact_secrets(docs, tables.build_secret_model(docs), path="source")
    return redacted.select("doc_id", "n_candidates", "n_secrets", "text")


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a compressed token store, then read it back and summarize each document."""
    tokenizer_path = tables.resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    store_dir = f"{resolve_output_dir(spark, output, 'store_token_ids')}/tokens"
    store = write_token_store(
        read_table(spark, data_dir, "documents"), tokenizer_path, store_dir, end_id=1
    )
    return store.read(packed=True).selectExpr(
        "doc_id",
        "start",
        "length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "length AS stored_bytes",
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each conversation into training windows with loss masks."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def compute_chat_digests(
    turns: DataFrame, budget: chat.WindowBudget = chat.WindowBudget()
) -> DataFrame:
    """Format conversations, then hash the turns and loss texts parsed back from each conversation's windows.

    Unlike windowing, computing a digest requires the whole conversation to fit in a single row.
    """
    windows = chat.format_conversations(turns, budget).withColumn(
        "turns", chat.parse_new_turns()
    )
    window_texts = struct(
        "first_turn",
        expr(
            r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
        ).alias("turns"),
        array_join(chat.extract_loss_texts(), "").alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(window_texts)).alias("texts"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    loss_text = array_join("texts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("texts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and mark one per cluster as kept."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    The unigram model is fitted on the pages' visible text, and the naive Bayes model on weakly labelled URLs.
    """
    pages = read_table(spark, data_dir, "pages")
    unigrams = Unigrams.fit(
        pages.select(extract_visible_text().alias("text"), url_host().alias("host")),
        host="host",
    )
    model = UrlModel.fit(generate_weak_labels(pages, unigrams=unigrams), unigrams)
    classified = classify_urls(pages.select("page_id", "url"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score", "words"
    )


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 over five-word shingles, and count each document's links."""
    return jaccard_join(read_table(spark, data_dir, "documents"), count_links=True)


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _hash_strings(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document with a classifier trained without the held-out labels."""
    model = tables.build_quality_model(
        read_table(spark, data_dir, "documents"), data_dir
    )
    predicted = (
        (col("score") >= tables.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = model.score(_read_documents(spark, data_dir))
    return scored.select(
        "doc_id", tables.is_held_out().alias("held_out"), "score", predicted
    )


def round_trip_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids, decode them, and hash both the ids and the decoded text."""
    encoded = round_trip(
        _read_documents(spark, data_dir), tables.load_piece_model(tokenizer_dir)
    )
    return encoded.select("doc_id", "pieces.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _hash_strings(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def report_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, and summarize the removed and retained text per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _hash_strings(strings: Column, separator: str) -> Column:
    return sha2(array_join(strings, separator), 256)
