"""Find near-duplicate embeddings with an exact metric range join (Das Sarma, He and Chaudhuri, 2014).

On the unit sphere, a cosine threshold is equivalent to a distance. Each vector is assigned to the
Voronoi cell of its nearest pivot, its *home* cell. By the triangle inequality, a vector further than
that distance from the boundary of another cell has no match there; otherwise it is replicated to that
cell as a *visitor*. Replication between two cells goes one way only, so each pair is compared once.
Large cells are split into tiles, and each tile is joined independently.

The choice of pivots affects performance, never the result. Pruning is effective for clustered
vectors, and negligible for vectors spread uniformly over many dimensions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, expr, size

from topicloom.functions.arrays import (
    Batches,
    group_batches_by_key,
    list_lengths,
    build_list_array,
    concat_ranges,
    to_matrix,
)
from topicloom.llm.components import (
    LINK_COUNTS_SCHEMA,
    assign_components,
    summarize_links,
)
from topicloom.llm.rows import deduplicate_by_key
from topicloom.operators.joins import broadcast_if_small
from topicloom.runtime import checkpoint, partition_by

VECTORS_PER_TILE = 4096
MAX_PIVOTS = 4096

# Cell assignment uses at most this many leading dimensions. This is safe: truncation only shrinks distances.
_PIVOT_DIMENSIONS = 1024
_VECTORS_PER_BLOCK = 256
_ROUNDING_TOLERANCE = 1e-12
_TILE_KEY_COLUMNS = ("dimensions", "cell", "tile")


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.9, tile_vectors: int = VECTORS_PER_TILE
) -> DataFrame:
    """Link all ``vec_id, embedding`` rows whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (direct links), ``component_id`` (the smallest id in the connected
    component) and ``kept``, which is true for the row with that id. Vectors that are null, empty or
    zero, or contain a null or non-finite element, are never linked; nor are vectors of different lengths.
    Rows are deduplicated by id with :func:`deduplicate_by_key`; other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    hashed_vectors = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    ).selectExpr(
        "bigint(vec_id) AS id",
        "embedding",
        f"if({is_valid}, unhex(sha2(string(embedding), 256)), NULL) AS digest",
    )
    distinct_vectors = checkpoint(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    assigned_vectors = _assign_cells(
        distinct_vectors,
        _sample_pivots(distinct_vectors, tile_vectors),
        math.sqrt(2 - 2 * threshold + 2 * _ROUNDING_TOLERANCE),
    )
    link_counts = _join_tiles(
        _assign_tiles(checkpoint(assigned_vectors), tile_vectors), threshold
    )
    components = assign_components(
        checkpoint(hashed_vectors.drop("embedding")), distinct_vectors, link_counts
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _sample_pivots(distinct_vectors: DataFrame, tile_vectors: int) -> np.ndarray:
    """Sample about one pivot per tile, deterministically by digest order."""
    n_pivots = min(math.ceil(distinct_vectors.count() / tile_vectors), MAX_PIVOTS)
    sample = (
        distinct_vectors.orderBy("digest")
        .limit(n_pivots)
        .select(F.slice("embedding", 1, _PIVOT_DIMENSIONS))
    )
    embeddings = sample.toArrow()[0].combine_chunks()
    return (
        _to_fixed_width_directions(embeddings, list_lengths(embeddings).max())
        if n_pivots
        else np.zeros((1, 1))
    )


def _assign_cells(
    distinct_vectors: DataFrame, pivots: np.ndarray, radius: float
) -> DataFrame:
    """Add each vector's nearest cell (``home``) and the cells it is replicated to (``visits``)."""
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)

    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centers = broadcast_pivots.value
        cells = np.arange(len(centers))
        squared_norms = (centers**2).sum(axis=1)
        for block in _iter_blocks(batches):
            # Half the squared distance to each pivot, omitting a term common to all pivots.
            distances = (
                squared_norms / 2
                - _to_fixed_width_directions(block, centers.shape[1]) @ centers.T
            )
            home = distances.argmin(axis=1, keepdims=True)
            pivot_distances = np.sqrt(
                (
                    squared_norms[home]
                    + squared_norms
                    - 2 * centers[home[:, 0]] @ centers.T
                ).clip(min=0)
                + _ROUNDING_TOLERANCE
            )
            is_near = (
                distances - distances.min(axis=1, keepdims=True)
                <= radius * pivot_distances + _ROUNDING_TOLERANCE
            )
            replica_mask = (
                is_near
                & (cells != home)
                & ((cells < home) == ((cells + home) % 2 == 0))
            )
            replica_cells = build_list_array(
                np.nonzero(replica_mask)[1], replica_mask.sum(axis=1)
            )
            yield pa.StructArray.from_arrays(
                [home[:, 0], replica_cells], ["home", "visits"]
            )

    cell_assignment = arrow_udf(
        compute_cells, "struct<home: bigint, visits: array<bigint>>"
    )("embedding").alias("places")
    assigned_vectors = distinct_vectors.select(
        "id",
        "copies",
        "embedding",
        size("embedding").alias("dimensions"),
        cell_assignment,
    )
    return assigned_vectors.select("*", "places.*").drop("places")


def _assign_tiles(assigned_vectors: DataFrame, tile_vectors: int) -> DataFrame:
    """Return one row per vector and tile. In its home cell, a vector is replicated to the tiles before its own."""
    tile_counts = assigned_vectors.groupBy("dimensions", col("home").alias("cell")).agg(
        ceil(count("*") / tile_vectors).alias("n_tiles")
    )
    last_tile = "if(cell = home, pmod(xxhash64(id), n_tiles), n_tiles - 1)"
    return (
        assigned_vectors.withColumn("cell", expr("explode(array_append(visits, home))"))
        .join(broadcast_if_small(checkpoint(tile_counts)), ["dimensions", "cell"])
        .withColumn("tile", expr(f"explode(sequence(0, {last_tile}))"))
        .selectExpr(
            *_TILE_KEY_COLUMNS,
            f"cell != home OR tile < {last_tile} AS is_visitor",
            "id",
            "copies",
            "embedding",
        )
    )


def _join_tiles(tiled_vectors: DataFrame, threshold: float) -> DataFrame:
    """Join one tile at a time, buffering its own vectors as the build side and streaming the replicas."""

    def join_partition(batches: Batches) -> Batches:
        build_tile, build_table = None, None
        for (*tile, is_visitor), tile_batches in group_batches_by_key(
            batches, [*_TILE_KEY_COLUMNS, "is_visitor"]
        ):
            if not is_visitor:
                build_tile = tile
                build_table = pa.Table.from_batches(tile_batches)
                build_matrix = _rescale_rows(to_matrix(build_table["embedding"]))
                tile_batches = build_table.to_batches()
            for block in _iter_blocks(tile_batches) if tile == build_tile else ():
                is_linked = _meets_cosine_threshold(
                    _rescale_rows(to_matrix(block["embedding"])),
                    build_matrix,
                    threshold,
                )
                if not is_visitor:
                    is_linked &= np.less.outer(
                        block["id"].to_numpy(), build_table["id"].to_numpy()
                    )
                if is_linked.any():
                    yield summarize_links(is_linked, pa.table(block), build_table)

    return (
        partition_by(tiled_vectors, *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "is_visitor")
        .mapInArrow(join_partition, LINK_COUNTS_SCHEMA)
    )


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of pairs that meet the threshold, recomputing borderline ones so blocking has no effect."""
    left_norms, right_norms = (
        np.sqrt((matrix**2).sum(axis=1)) for matrix in (left, right)
    )
    cosines = (left / left_norms[:, None]) @ right.T
    cosines /= right_norms
    is_linked = cosines >= threshold - _ROUNDING_TOLERANCE
    flat_indices = np.flatnonzero(is_linked)
    rows, columns = np.divmod(
        flat_indices[cosines.ravel()[flat_indices] < threshold + _ROUNDING_TOLERANCE],
        len(right),
    )
    for row in np.unique(rows):
        borderline_columns = columns[rows == row]
        dot_products = (left[row] * right[borderline_columns]).sum(axis=1)
        is_linked[row, borderline_columns] = (
            dot_products / (left_norms[row] * right_norms[borderline_columns])
            >= threshold
        )
    return is_linked


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that its squares neither overflow nor underflow."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_fixed_width_directions(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize variable-length vectors, then truncate or zero-pad them to ``width``."""
    lengths = list_lengths(embeddings)
    matrix = np.zeros((len(embeddings), max(lengths.max(), width)))
    matrix.ravel()[
        concat_ranges(np.arange(len(embeddings)) * matrix.shape[1], lengths)
    ] = embeddings.flatten().to_numpy()
    matrix = _rescale_rows(matrix)
    return matrix[:, :width] / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=_ROUNDING_TOLERANCE
    )


def _iter_blocks(
    batches: Iterator[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + _VECTORS_PER_BLOCK]
            for start in range(0, len(batch), _VECTORS_PER_BLOCK)
        )
