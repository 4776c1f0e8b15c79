"""Dense, single-machine reference implementations of the models, used to validate the Spark jobs."""

from collections import Counter
from itertools import batched

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import read_rows
from topicloom.plans.inputs_sql import TERMS


def extract_terms(texts, data_dir):
    """Return the normalized terms of each text, using the SQL tokenizer and stemmer."""
    with duckdb.connect() as connection:
        texts = pa.array(texts, pa.string())
        connection.register(
            "texts", pa.table({"id": np.arange(len(texts)), "text": texts})
        )
        connection.register(
            "stop_words", pq.read_table(f"{data_dir}/stop_words.parquet")
        )
        query = (
            f"WITH {TERMS} SELECT id, list(term ORDER BY pos) FROM terms GROUP BY id"
        )
        terms_by_id = dict(connection.sql(query).fetchall())
    return [terms_by_id.get(i, []) for i in range(len(texts))]


def read_distinct_lines(data_dir):
    """Return corpus lines deduplicated and sorted by ID, each with a ``terms`` field."""
    lines_by_id = {row["line_id"]: row for row in read_rows(data_dir, "corpus_lines")}
    lines = [lines_by_id[line_id] for line_id in sorted(lines_by_id)]
    term_lists = extract_terms([line["text"] for line in lines], data_dir)
    return [{**line, "terms": terms} for line, terms in zip(lines, term_lists)]


def read_token_rows(data_dir, table_name="token_docs"):
    """Return the rows of a tokenized table sorted by ID, with their non-null tokens as ``terms``."""
    rows = sorted(
        read_rows(data_dir, table_name), key=lambda row: next(iter(row.values()))
    )
    return [
        {**row, "terms": [t for t in row["tokens"] or [] if t is not None]}
        for row in rows
    ]


def current_files(data_dir):
    """Return the latest upload of each file, sorted by bucket and object name."""
    uploads = sorted(
        read_rows(data_dir, "stored_files"),
        key=lambda u: (u["uploaded_at"], u["upload_id"]),
    )
    latest_by_key = {
        (upload["bucket_name"], upload["object_name"]): upload for upload in uploads
    }
    return [latest_by_key[file_key] for file_key in sorted(latest_by_key)]


def decode_lines(payload):
    """Split a payload into lines, or return an empty list if it is not valid UTF-8."""
    try:
        return payload.decode().split("\n")
    except UnicodeDecodeError:
        return []


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms < 1e-9, np.inf, norms)


def dense(vectors, n_cols=None):
    """Validate sparse ``(topic, value)`` vectors and convert them to a dense matrix."""
    n_cols = (
        1 + max((v[-1]["topic"] for v in vectors if v), default=-1)
        if n_cols is None
        else n_cols
    )
    matrix = np.zeros((len(vectors), n_cols))
    for row, vector in zip(matrix, vectors):
        topics = [entry["topic"] for entry in vector]
        assert topics == sorted(set(topics))
        row[topics] = [entry["value"] for entry in vector]
        assert (np.abs(row[topics]) > 1e-9).all()
    return matrix


class ExactModel:
    """Reference TF-IDF and exact SVD topic model for a corpus of term lists."""

    def __init__(self, corpus, n_topics=300):
        doc_freq = Counter(term for terms in corpus for term in set(terms))
        self.terms = sorted(term for term in doc_freq if doc_freq[term] < len(corpus))
        self.column = {term: i for i, term in enumerate(self.terms)}
        self.idf = np.log2(
            len(corpus) / np.array([doc_freq[term] for term in self.terms])
        )
        self.weights = self.weigh(corpus)
        self.sigmas, self.loadings = truncated_svd(self.weights, n_topics)
        self.vectors = self.weights @ self.loadings

    def weigh(self, corpus):
        counts = np.zeros((len(corpus), len(self.terms)))
        for row, terms in zip(counts, corpus):
            np.add.at(
                row, [self.column[term] for term in terms if term in self.column], 1
            )
        return normalize_rows(counts * self.idf)


def truncated_svd(weights, n_topics=300):
    """Return the retained singular values and their right singular vectors."""
    eigenvalues, left_vectors = np.linalg.eigh(weights @ weights.T)
    eigenvalues, left_vectors = (
        eigenvalues[::-1][:n_topics].clip(0),
        left_vectors[:, ::-1],
    )
    rank = sum(
        eigenvalues[i:].sum() > 1e-3 * eigenvalues.sum()
        for i in range(len(eigenvalues))
    )
    sigmas = np.sqrt(eigenvalues[:rank])
    return sigmas, weights.T @ left_vectors[:, :rank] / sigmas


def assert_chunk_vectors(rows, corpus):
    """Assert that ``rows`` hold the vectors of ``corpus`` in order, with one model per five-document chunk."""
    assert len(rows) == len(corpus)
    for chunk_id, (chunk, term_lists) in enumerate(
        zip(batched(rows, 5), batched(corpus, 5))
    ):
        model = ExactModel(term_lists)
        gram_matrix = model.vectors @ model.vectors.T
        vectors = dense([row["vector"] for row in chunk], len(model.sigmas))
        assert {(row["chunk_id"], row["n_topics"]) for row in chunk} == {
            (chunk_id, len(model.sigmas))
        }
        assert np.allclose(vectors @ vectors.T, gram_matrix, rtol=0, atol=1e-8)
        assert np.allclose(
            vectors.T @ vectors, np.diag(model.sigmas**2), rtol=0, atol=1e-8
        )
        assert [row["sq_length"] for row in chunk] == pytest.approx(
            np.diag(gram_matrix), abs=1e-9
        )
        assert [row["mean_dot"] for row in chunk] == pytest.approx(
            gram_matrix.mean(axis=1), abs=1e-9
        )


def assert_file_vectors(result_df, uploads, key_cols, data_dir):
    """Assert that ``result_df`` holds the chunk vectors of all valid UTF-8 ``uploads`` and no others."""
    lines_by_file = {
        tuple(upload[key] for key in key_cols): decode_lines(upload["payload"])
        for upload in uploads
    }
    term_lists = iter(
        extract_terms(
            [text for texts in lines_by_file.values() for text in texts], data_dir
        )
    )
    rows = result_df.toArrow().to_pylist()
    rows_by_key = {
        tuple(row[key] for key in [*key_cols, "line_no"]): row for row in rows
    }
    assert len(rows) == sum(map(len, lines_by_file.values()))
    for file_key, texts in lines_by_file.items():
        assert_chunk_vectors(
            [rows_by_key[*file_key, i] for i in range(len(texts))],
            [next(term_lists) for _ in texts],
        )
