"""Fit an independent, exact topic model (LSI) to each small chunk of lines.

Lines are shuffled once, by chunk, before tokenization while they are still compact. Each task then
streams its chunks in batches, so memory usage does not depend on the number of chunks.

All functions expect complete chunks with the columns ``chunk_id, pos, chunk_size, text``.
``by`` lists the grouping columns, such as the file name, within which chunk ids are assigned.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, explode_outer, isnotnull, sqrt
from pyspark.sql.types import StructType

from topicloom.functions.arrays import Batches, append_columns
from topicloom.functions.chunk_models import ChunkModels
from topicloom.functions.topics import VECTOR_TYPE, to_sparse_vectors
from topicloom.operators.terms import normalize_terms
from topicloom.operators.tfidf import idf
from topicloom.runtime import partition_by

# Squared distances below this threshold are treated as zero.
DISTANCE_TOLERANCE = 1e-6

_RESULT_SCHEMA = (
    f"n_topics int, vector {VECTOR_TYPE}, sq_length double, mean_dot double"
)
VECTOR_SCHEMA = f"chunk_id bigint, {_RESULT_SCHEMA}"


def vectorize_chunked(
    lines: DataFrame,
    stop_words: Sequence[str],
    by: Sequence[str] = (),
    keep_cols: Sequence[str] = ("line_no",),
    tokens_col: str | None = None,
) -> DataFrame:
    """Return each line's ``by`` and ``keep_cols`` columns and its ``vector`` in its chunk's topic space.

    ``sq_length`` and ``mean_dot`` (the dot product with the chunk's mean vector) are invariant to
    the arbitrary signs of the topics. A line with no TF-IDF weights gets the vector ``[]``. Set
    ``tokens_col`` to a pre-tokenized column in ``keep_cols`` to use it instead of the text.
    """

    def build_line_rows(table: pa.Table, models: ChunkModels) -> pa.Table:
        vectors, sq_lengths = to_sparse_vectors(models.points[models.is_line])
        centroids = models.points.sum(axis=1) / models.n_lines[:, None]
        return append_columns(
            table,
            n_topics=np.count_nonzero(models.sigmas, axis=1)
            .astype(np.int32)
            .repeat(models.n_lines),
            vector=vectors,
            sq_length=sq_lengths,
            mean_dot=np.einsum("clt,ct->cl", models.points, centroids)[models.is_line],
        )

    return _fit_chunks(
        lines, stop_words, by, keep_cols, build_line_rows, _RESULT_SCHEMA, tokens_col
    )


def chunk_topics(
    lines: DataFrame, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each chunk ``topic``'s singular value ``sigma`` and its ``share`` of the sum of squared sigmas."""

    def build_topic_rows(table: pa.Table, models: ChunkModels) -> pa.Table:
        chunk_idx, topic_idx = np.nonzero(models.sigmas)
        sigmas = models.sigmas[chunk_idx, topic_idx]
        return append_columns(
            table.take(models.first_rows[chunk_idx]),
            topic=topic_idx.astype(np.int32),
            sigma=sigmas,
            share=sigmas**2 / models.n_weighted[chunk_idx],
        )

    return _fit_chunks(
        lines,
        stop_words,
        by,
        (),
        build_topic_rows,
        "topic int, sigma double, share double",
    )


def chunk_distances(
    lines: DataFrame, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the squared Euclidean ``distance`` between each ``line_id`` and each later ``other_id``.

    Vectors are only comparable within a chunk, so a chunk of five lines produces ten rows.
    """

    def build_pair_rows(table: pa.Table, models: ChunkModels) -> pa.Table:
        chunk_idx, left, right = np.nonzero(
            np.triu(models.is_line[:, :, None] & models.is_line[:, None, :], 1)
        )
        distances = (
            (models.points[chunk_idx, left] - models.points[chunk_idx, right]) ** 2
        ).sum(axis=1)
        chunk_offsets = models.first_rows[chunk_idx]
        return append_columns(
            table.take(chunk_offsets + left),
            other_id=table["line_id"].take(chunk_offsets + right),
            distance=np.where(distances < DISTANCE_TOLERANCE, 0.0, distances),
        )

    pairs = _fit_chunks(
        lines,
        stop_words,
        by,
        ["line_id"],
        build_pair_rows,
        "other_id bigint, distance double",
    )
    return pairs.select(*by, "line_id", "other_id", "chunk_id", "distance")


def chunk_tfidf(
    lines: DataFrame, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each chunk's TF-IDF weights as ``line_id, term, chunk_id, term_id, df, weight``.

    ``term_id`` is assigned per chunk, ordered by the first line containing the term, then by code point.
    """
    chunk_keys = [*by, "chunk_id"]
    term_window = Window.partitionBy(*chunk_keys, "term")
    raw_weight = col("tf") * idf(col("chunk_size"), col("df"))
    counts = (
        partition_by(normalize_terms(lines, stop_words), *chunk_keys)
        .select(
            *chunk_keys,
            "chunk_size",
            "pos",
            "line_id",
            explode_outer("terms").alias("term"),
        )
        .filter(isnotnull("term"))
        .groupBy(*chunk_keys, "chunk_size", "pos", "line_id", "term")
        .agg(count("*").alias("tf"))
        .withColumns(
            {
                "df": count("*").over(term_window),
                "first": F.min("pos").over(term_window),
            }
        )
    )
    term_id = (
        dense_rank().over(Window.partitionBy(*chunk_keys).orderBy("first", "term")) - 1
    )
    weight = raw_weight / sqrt(
        F.sum(raw_weight * raw_weight).over(Window.partitionBy(*chunk_keys, "pos"))
    )
    return (
        counts.withColumn("term_id", term_id.cast("bigint"))
        .filter(col("df") < col("chunk_size"))
        .select(
            *by, "line_id", "term", "chunk_id", "term_id", "df", weight.alias("weight")
        )
    )


def _fit_chunks(
    lines: DataFrame,
    stop_words: Sequence[str],
    by: Sequence[str],
    keep_cols: Sequence[str],
    build_rows: Callable[[pa.Table, ChunkModels], pa.Table],
    result_schema: str,
    tokens_col: str | None = None,
) -> DataFrame:
    """Fit a model per chunk and call ``build_rows`` on each batch's ``by, keep_cols, chunk_id`` columns and models."""
    passthrough_cols = [*by, *keep_cols, "chunk_id"]

    def fit_partition(batches: Batches) -> Batches:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            pos = table["pos"].to_numpy()
            n_complete_rows = (
                np.flatnonzero(pos + 1 == table["chunk_size"].to_numpy()).max(
                    initial=-1
                )
                + 1
            )
            table, buffered = (
                table.slice(0, n_complete_rows),
                table.slice(n_complete_rows).to_batches(),
            )
            if n_complete_rows:
                models = ChunkModels.fit(table["terms"], pos[:n_complete_rows])
                yield from build_rows(
                    table.select(passthrough_cols), models
                ).to_batches()

    lines = lines.select(
        *passthrough_cols, "pos", "chunk_size", *([] if tokens_col else ["text"])
    )
    sorted_lines = partition_by(lines, *by, "chunk_id").sortWithinPartitions(
        "chunk_id", *by, "pos"
    )
    schema = StructType(
        [
            *(lines.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(result_schema),
        ]
    )
    return normalize_terms(sorted_lines, stop_words, tokens=tokens_col).mapInArrow(
        fit_partition, schema.toNullable()
    )
