"""The document-term matrix, stored as a table of row blocks of bounded size.

Joining a 300-dimensional vector to every weight would inflate the data a hundredfold. Instead, each
block lists its distinct terms once, so per-term data is shuffled once per block, frequent terms do
not become hot keys, and the multiplication runs in NumPy. Larger blocks amortize each shuffled term
over more weights. The term rows are streamed through the task, so blocks can be large.

A ``scope`` is a set of documents with its own model. Documents are assigned to their scope's blocks
by a hash of ``doc_id``, so neither a large scope nor many duplicate documents cause task skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from topicloom.functions.arrays import (
    Batches,
    group_batches_by_key,
    compress_integers,
    decompress_integers,
    coalesce_batches,
    list_lengths,
    build_list_array,
    to_single_list,
    to_contiguous_array,
    append_columns,
)
from topicloom.functions.sparse import SparseRows
from topicloom.operators.joins import broadcast_if_small, lookup_join
from topicloom.operators.tfidf import idf
from topicloom.runtime import checkpoint, partition_count, shuffle_partition_count

BLOCK_SIZE_KEY = "spark.topicloom.blockSize"
# Sizes are measured in terms, plus a fixed overhead per document for its dense output vector.
DEFAULT_BLOCK_SIZE = 6_000_000
DOCUMENT_OVERHEAD = 40
# Fitting stores document vectors in single precision and does not carry the other document columns.
FIT_DOCUMENT_OVERHEAD = 14
# Small scopes are split into extra blocks to increase parallelism. Fitting sends term data to every
# block on each pass, so it benefits less from extra blocks than projection does.
PROJECTION_SMALL_BLOCK_SIZE = 60_000
FIT_SMALL_BLOCK_SIZE = 130_000
# Groups up to this size use a single block and are small enough for one task to hold the whole model.
SINGLE_BLOCK_SIZE = 400_000

# Bytes of documents that a task buffers before sorting and serializing them by block.
_SERIALIZE_BUFFER_BYTES = 32 << 20

_COUNTS_SCHEMA = (
    "terms array<string>, dfs array<int>, lengths binary, columns binary, counts binary"
)
_BLOCK_METADATA_SCHEMA = "scope bigint, block int, n_blocks int, n_docs bigint"
_BLOCK_METADATA_COLUMNS = ["scope", "block", "n_blocks", "n_docs"]


@dataclass(frozen=True)
class Block:
    """An executor-side view of one row of a block table."""

    row: pa.RecordBatch | pa.Table

    def __getitem__(self, column: str):
        """Return a list column as an Arrow array and any other column as a Python value."""
        value = self.row[column][0]
        return value.values if isinstance(value, pa.ListScalar) else value.as_py()

    def counts(self) -> SparseRows:
        """Return the term count matrix, with one row per entry of ``docs`` and one column per entry of ``terms``."""
        parts = (
            decompress_integers(self[name]) for name in ("lengths", "columns", "counts")
        )
        return SparseRows(*parts, len(self["dfs"]))

    def weights(self, idf: np.ndarray | None = None) -> SparseRows:
        """Return L2-normalized TF-IDF rows using the given per-term ``idf``, or the block's own by default."""
        return (
            self.counts()
            .scale_columns(self["idf"].to_numpy() if idf is None else idf)
            .unit_rows()
        )


BlockHandler = Callable[[Block, Batches], Batches]


def pack_corpus(
    docs: DataFrame, small_block_size: int, document_overhead: int = DOCUMENT_OVERHEAD
) -> DataFrame:
    """Pack ``doc_id, terms`` documents into the blocks of a single scope and checkpoint the result.

    Each block's ``docs`` lists all its documents with their other columns, including documents without terms.
    """
    corpus_stats = docs.agg(*_size_aggregates()).select(
        "n_docs", _block_count(docs, small_block_size, document_overhead)
    )
    n_docs, n_blocks = corpus_stats.first()
    scope_exprs = [
        "bigint(0) AS scope",
        f"{n_blocks} AS n_blocks",
        f"bigint({n_docs}) AS n_docs",
    ]
    return _pack_blocks(
        docs.selectExpr("*", *scope_exprs),
        min(n_blocks, shuffle_partition_count(docs.sparkSession)),
        in_parcels=True,
    )


def pack_groups(docs: DataFrame, group_col: str) -> DataFrame:
    """Like :func:`pack_corpus`, but with one scope per value of ``group_col``. Small groups get a single block."""
    scoped_docs = docs.withColumn("scope", col(group_col).cast("bigint"))
    is_large = col("size") > min(SINGLE_BLOCK_SIZE, _block_size(docs))
    n_blocks = when(
        is_large, greatest(_block_count(docs, FIT_SMALL_BLOCK_SIZE), lit(2))
    ).otherwise(1)
    scope_stats = checkpoint(
        scoped_docs.groupBy("scope")
        .agg(*_size_aggregates())
        .withColumn("n_blocks", n_blocks)
    )
    return _pack_blocks(
        lookup_join(scoped_docs, scope_stats, ["scope"], "size").drop("size"),
        shuffle_partition_count(docs.sparkSession),
    )


def with_idf(blocks: DataFrame, model: DataFrame) -> DataFrame:
    """Add each term's ``idf`` from a ``scope, term, idf, is_single`` table and checkpoint the blocks for fitting.

    A document's singleton terms, which occur in no other document, form collinear columns. Fitting
    collapses them into one representative column without changing the result. ``leaders`` holds each
    term's representative and ``shares`` its coefficient in that column. Weighting by ``scales`` instead
    of ``idf`` leaves only the representatives nonzero. Also adds ``mass``, each column's sum of squared
    weights, and ``n_weighted``, the number of documents with nonzero weights.
    """

    def add_weight_columns(block: Block, batches: Batches) -> Batches:
        counts = block.counts()
        idf_values = np.zeros(counts.n_columns)
        is_singleton = np.zeros(counts.n_columns, bool)
        for batch in batches:
            column_indices, *term_stats = batch["found"].flatten().flatten()
            idf_values[column_indices], is_singleton[column_indices] = term_stats
        representatives, coefficients = _collapse_singleton_columns(
            counts, is_singleton
        )
        scales = (
            idf_values
            / coefficients
            * (representatives == np.arange(len(representatives)))
        )
        weights = block.weights(scales)
        term_arrays = {
            "idf": idf_values,
            "leaders": representatives,
            "shares": coefficients,
            "scales": scales,
        }
        columns = {
            name: to_single_list(array)
            for name, array in (
                term_arrays | {"mass": weights.column_squares()}
            ).items()
        }
        yield from append_columns(
            block.row, **columns, n_weighted=[np.count_nonzero(weights.lengths)]
        ).to_batches()

    count_blocks = blocks.drop("docs")
    weight_schema = StructType.fromDDL(
        "idf array<double>, leaders array<int>, shares array<double>, scales array<double>, "
        "mass array<double>, n_weighted bigint"
    )
    matched_terms = model.select("scope", "term", "idf", "is_single").join(
        _explode_block_terms(blocks), ["scope", "term"]
    )
    terms_by_block = matched_terms.groupBy("scope", "block").agg(
        expr("collect_list(struct(column, idf, is_single)) AS found")
    )
    return checkpoint(
        cogroup_blocks(
            count_blocks,
            terms_by_block,
            add_weight_columns,
            StructType([*count_blocks.schema, *weight_schema]),
        )
    )


def with_own_idf(blocks: DataFrame) -> DataFrame:
    """Apply :func:`with_idf` using the document frequencies of each block's own scope."""
    model = (
        blocks.select(
            "scope", "n_docs", inline(arrays_zip("terms", "dfs")).alias("term", "df")
        )
        .groupBy("scope", "term")
        .agg(
            idf(F.max("n_docs"), F.sum("df")).alias("idf"),
            expr("sum(df) = 1 AS is_single"),
        )
    )
    return with_idf(blocks, model)


def join_terms(
    blocks: DataFrame,
    term_table: DataFrame,
    handler: BlockHandler,
    schema: StructType | str,
    excluded_terms: pa.Table | None = None,
) -> DataFrame:
    """Apply :func:`cogroup_blocks` to each block and the rows of a ``scope, term`` table that match its terms.

    ``excluded_terms`` are skipped. Rows arrive sorted by ``column``, the term's index in the block's matrix.
    """
    block_terms = _explode_block_terms(blocks)
    if excluded_terms is not None:
        excluded_df = broadcast(
            blocks.sparkSession.createDataFrame(excluded_terms.select(["term"]))
        )
        block_terms, term_table = (
            side.join(excluded_df, "term", "anti") for side in (block_terms, term_table)
        )
    matched_terms = term_table.join(broadcast_if_small(block_terms), ["scope", "term"])
    return cogroup_blocks(
        blocks, matched_terms.drop("term"), handler, schema, ["column"]
    )


def cogroup_blocks(
    blocks: DataFrame,
    rows: DataFrame,
    handler: BlockHandler,
    schema: StructType | str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``handler`` with each block and a stream of the ``rows`` that share its ``scope, block`` key."""

    def process_partition(batches: Batches) -> Batches:
        for _, group_batches in group_batches_by_key(batches, ["scope", "block"]):
            first_batch = next(group_batches)
            block = Block(pa.RecordBatch.from_struct_array(first_batch["own"][:1]))
            row_batches = (
                batch.drop_columns("own")
                for batch in chain([first_batch[1:]], group_batches)
                if len(batch)
            )
            yield from handler(block, row_batches)

    combined = blocks.select("scope", "block", struct("*").alias("own")).unionByName(
        rows, allowMissingColumns=True
    )
    partitioned = partition_round_robin(combined, "block", partition_count(blocks))
    return partitioned.sortWithinPartitions(
        "scope", "block", isnull("own"), *sort_cols
    ).mapInArrow(process_partition, schema)


def partition_round_robin(
    df: DataFrame, index_col: str, n_partitions: int
) -> DataFrame:
    """Partition each scope round-robin by ``index_col``, adding the partition id as ``task``.

    Hash partitioning would leave some partitions empty.
    """
    partition_id = expr(f"int(pmod(bigint(hash(scope)) + {index_col}, {n_partitions}))")
    return df.withColumn("task", partition_id).repartitionById(n_partitions, "task")


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield each row of a partition as a :class:`Block`."""
    for batch in batches:
        yield from (Block(batch.slice(i, 1)) for i in range(len(batch)))


def _size_aggregates() -> list[Column]:
    return [
        count("*").alias("n_docs"),
        F.sum(size("terms") + DOCUMENT_OVERHEAD).alias("size"),
    ]


def _block_size(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get(BLOCK_SIZE_KEY, str(DEFAULT_BLOCK_SIZE)))


def _block_count(
    docs: DataFrame, small_block_size: int, document_overhead: int = DOCUMENT_OVERHEAD
) -> Column:
    """Return the number of blocks needed to respect the size limit, or more if cores would be idle.

    Each additional block reduces the work per task but adds a constant amount of shuffle traffic, so the
    optimal count for a small scope grows with the square root of its size.
    """
    scope_size = col("size")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    target_parallelism = least(ceil(sqrt(scope_size / small_block_size)), lit(cores))
    adjusted_size = scope_size + (document_overhead - DOCUMENT_OVERHEAD) * col("n_docs")
    return greatest(
        ceil(adjusted_size / _block_size(docs)), target_parallelism, lit(1)
    ).cast("int")


def _pack_blocks(
    docs: DataFrame, n_partitions: int, in_parcels: bool = False
) -> DataFrame:
    """Group documents into checkpointed blocks.

    ``in_parcels`` serializes documents in per-block batches before the shuffle, which is worthwhile when
    a task has many documents for each block.
    """
    doc_struct = struct(
        *docs.drop("scope", "n_blocks", "n_docs", "terms").columns
    ).alias("doc")
    block_id = expr("int(pmod(xxhash64(doc_id), n_blocks)) AS block")
    members = docs.select("scope", block_id, "n_blocks", "n_docs", doc_struct, "terms")
    schema = StructType.fromDDL(f"{_BLOCK_METADATA_SCHEMA}, {_COUNTS_SCHEMA}")
    schema.add("docs", ArrayType(members.schema["doc"].dataType))
    if in_parcels:
        members = members.mapInArrow(
            _serialize_by_block, f"{_BLOCK_METADATA_SCHEMA}, parcel binary"
        )
    groups = partition_round_robin(members, "block", n_partitions).groupBy(
        "task", "scope", "block"
    )
    return checkpoint(
        groups.applyInArrow(
            _count_serialized_terms if in_parcels else _count_terms, schema
        )
    )


def _serialize_by_block(batches: Batches) -> Batches:
    """Serialize each block's documents as a compressed Arrow IPC stream with dictionary-encoded terms."""
    for table in coalesce_batches(filter(len, batches), _SERIALIZE_BUFFER_BYTES):
        for _, group_batches in group_batches_by_key(
            table.sort_by("block").to_batches(), ["scope", "block"]
        ):
            members = pa.Table.from_batches(group_batches)
            sink = pa.BufferOutputStream()
            term_lists = to_contiguous_array(members["terms"])
            encoded_terms = build_list_array(
                term_lists.flatten().dictionary_encode(), list_lengths(term_lists)
            )
            payload = append_columns(members.drop_columns("terms"), terms=encoded_terms)
            with pa.ipc.new_stream(
                sink, payload.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_table(payload)
            block_metadata = members.select(_BLOCK_METADATA_COLUMNS)[:1]
            yield from append_columns(
                block_metadata, parcel=[sink.getvalue().to_pybytes()]
            ).to_batches()


def _count_serialized_terms(parcels: pa.Table) -> pa.Table:
    members = pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in parcels["parcel"]
    )
    return _count_terms(
        append_columns(
            members.drop_columns("terms"),
            terms=members["terms"].cast(pa.list_(pa.string())),
        )
    )


def _count_terms(members: pa.Table) -> pa.Table:
    """Build one block's term counts, sorting documents and terms so the result is independent of input order."""
    members = members.take(pc.sort_indices(pc.struct_field(members["doc"], "doc_id")))
    term_lists = to_contiguous_array(members["terms"])
    terms = term_lists.flatten().unique().sort()
    rows = np.repeat(np.arange(len(members)), list_lengths(term_lists))
    flat_indices = (
        rows * len(terms) + pc.index_in(term_lists.flatten(), terms).to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(terms), 1))
    return pa.table(
        {
            **{name: members[name][:1] for name in _BLOCK_METADATA_COLUMNS},
            "terms": to_single_list(terms),
            "dfs": to_single_list(np.bincount(columns).astype(np.int32)),
            "lengths": compress_integers(np.bincount(rows, minlength=len(members))),
            "columns": compress_integers(columns),
            "counts": compress_integers(counts),
            "docs": to_single_list(to_contiguous_array(members["doc"])),
        }
    )


def _collapse_singleton_columns(
    counts: SparseRows, is_singleton: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's representative column and coefficient.

    A singleton column maps to the first singleton column in its row, with its count L2-normalized over
    that row's singletons as the coefficient. Any other column maps to itself with a coefficient of 1.
    """
    singletons = counts.scale_columns(is_singleton.astype(float)).unit_rows()
    representatives = np.arange(counts.n_columns, dtype=np.int32)
    coefficients = np.ones(counts.n_columns)
    representatives[singletons.columns] = singletons.columns[
        singletons.starts[singletons.rows]
    ]
    coefficients[singletons.columns] = singletons.values
    return representatives, coefficients


def _explode_block_terms(blocks: DataFrame) -> DataFrame:
    return blocks.select("scope", "block", posexplode("terms").alias("column", "term"))
