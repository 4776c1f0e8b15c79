"""Find benchmark passages in a corpus with a prefix-filtered set join (Xiao et al., 2008).

A benchmark *window* is a set of shingles at known offsets. A document that contains the window has
all of them, so the join only needs a one-shingle prefix: the rarest in the corpus. Candidate matches
are filtered by document length and shingle position, then verified by comparing the window with the
document word by word.

Documents are never shuffled. They are scanned against a fixed-size Bloom filter built from the
benchmark, so the benchmark itself can be of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from topicloom.functions.arrays import Batches, build_list_array, concat_ranges
from topicloom.llm.texts import (
    MAX_SLICE_BYTES,
    Words,
    limit_batch_bytes,
    build_byte_classes,
    extract_byte_ranges,
    slice_by_size,
)
from topicloom.operators.joins import broadcast_if_small, salted_join
from topicloom.runtime import checkpoint, repartition_if_needed

WINDOW_WORDS = 13
SHINGLE_WORDS = 4

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_BYTE_CLASSES = build_byte_classes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Number of 64-bit cells in the Bloom filter (8 MB in total).
_BLOOM_FILTER_CELLS = 1 << 20
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_PROBES_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, "
    "token bigint, position bigint, lead bigint, context array<binary>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, percent: int = 5
) -> DataFrame:
    """Measure how much of each document overlaps with the ``item_id, text`` benchmark.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Returns
    ``doc_id, text_hash, n_words``, the count (``n_hit``) and zero-based positions (``hit_words``) of
    the words covered by a matching window, the sorted matching ``item_ids``, and a ``contaminated``
    flag, which is set if there is a match and matches cover at least ``percent`` of the words.

    A to Z are lowercased, and a null text has no words. Documents are keyed by id and text, so
    duplicate rows produce one result and a null id is treated like any other. An item with a null
    id still matches words but is omitted from ``item_ids``. Other columns are ignored.
    """
    texts = repartition_if_needed(docs.select("doc_id", "text"), "doc_id")
    windows = checkpoint(_build_benchmark_windows(benchmark, window))
    widths = [
        row[0]
        for row in windows.selectExpr(f"least(size(words), {SHINGLE_WORDS})")
        .distinct()
        .collect()
    ]
    prefixes = checkpoint(_select_prefix_tokens(windows, texts, widths))
    probes = checkpoint(
        _build_probes(texts, _build_bloom_filter(prefixes), widths, window)
    )

    start = col("position") - col("offset")
    matches = (
        salted_join(probes.filter("token IS NOT NULL"), prefixes, ["token"], "doc_id")
        .filter((start >= 0) & (start + F.size("words") <= col("n_words")))
        .filter(
            "if(lead >= offset, slice(context, int(lead - offset + 1), size(words)) = words, false)"
        )
        .select(
            *_DOCUMENT_COLUMNS,
            "item_id",
            sequence(start, start + F.size("words") - 1).alias("covered"),
        )
    )
    all_docs = probes.filter("token IS NULL").select(*_DOCUMENT_COLUMNS)
    return (
        matches.unionByName(all_docs, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            sort_array(array_distinct(flatten(collect_set("covered")))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", F.size("hit_words").cast("bigint"))
        .withColumn(
            "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window, percent).filter(
        "contaminated"
    )
    contaminated = broadcast_if_small(
        checkpoint(contaminated.select("doc_id", "text_hash"))
    ).alias("found")
    join_condition = expr(
        "docs.doc_id <=> found.doc_id AND xxhash64(docs.text) = found.text_hash"
    )
    return docs.alias("docs").join(contaminated, join_condition, "left_anti")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id, words, tokens`` for each window, where ``tokens`` are its shingle hashes in order."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, MAX_SLICE_BYTES // window):
            words = Words.split(batch["text"], _WORD_BYTE_CLASSES)
            for size in range(1, window + 1):
                window_counts = np.where(
                    words.counts.clip(max=window) == size, words.counts - size + 1, 0
                )
                window_starts = concat_ranges(words.offsets[:-1], window_counts)
                width = min(size, SHINGLE_WORDS)
                n_tokens = np.full(len(window_starts), size - width + 1)
                tokens = words.phrase_hashes(
                    concat_ranges(window_starts, n_tokens), width
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.rows[window_starts]),
                        "words": _extract_word_lists(
                            words, window_starts, window_starts + size
                        ),
                        "tokens": build_list_array(tokens, n_tokens),
                    }
                )

    items = benchmark.select("item_id", "text")
    id_type = items.schema[0].dataType.simpleString()
    return items.mapInArrow(
        extract_windows, f"item_id {id_type}, words array<binary>, tokens array<bigint>"
    )


def _select_prefix_tokens(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``item_id, words, token, offset`` for the shingle of each window that is rarest in the corpus."""
    shingles = windows.select(
        "item_id", "words", posexplode("tokens").alias("offset", "token")
    )
    bloom_filter = _build_bloom_filter(shingles)

    def count_tokens(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            for _, _, tokens in _find_candidate_shingles(
                Words.split(batch["text"], _WORD_BYTE_CLASSES),
                bloom_filter.value,
                widths,
            ):
                yield pa.record_batch(
                    list(np.unique(tokens, return_counts=True)), ["token", "count"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token bigint, count bigint"
    )
    frequencies = partial_counts.groupBy("token").agg(F.sum("count").alias("frequency"))
    rarest = F.min(struct(coalesce("frequency", lit(0)), "token", "offset")).alias(
        "rarest"
    )
    prefixes = (
        shingles.join(frequencies, "token", "left")
        .groupBy("item_id", "words")
        .agg(rarest)
    )
    return prefixes.select("item_id", "words", "rarest.token", "rarest.offset")


def _build_probes(
    texts: DataFrame, bloom_filter: Broadcast, widths: list[int], window: int
) -> DataFrame:
    """Return one row per document, plus one per shingle that may match a prefix token.

    Shingle rows include the ``context`` words that a window could cover, ``lead`` of which precede it.
    """

    def scan_documents(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            words = Words.split(batch["text"], _WORD_BYTE_CLASSES)
            doc_columns = [batch["doc_id"], batch["text_hash"], pa.array(words.counts)]
            column_names = [*_DOCUMENT_COLUMNS, "token", "position", "lead", "context"]
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in (*[pa.int64()] * 3, pa.list_(pa.binary()))
            ]
            yield pa.record_batch([*doc_columns, *null_columns], column_names)
            for width, shingle_starts, tokens in _find_candidate_shingles(
                words, bloom_filter.value, widths
            ):
                rows = np.searchsorted(words.offsets, shingle_starts, "right") - 1
                starts = np.maximum(
                    shingle_starts - (window - width), words.offsets[rows]
                )
                ends = np.minimum(shingle_starts + window, words.offsets[rows + 1])
                shingle_columns = [
                    tokens,
                    shingle_starts - words.offsets[rows],
                    shingle_starts - starts,
                ]
                candidates = pa.record_batch(
                    [*(column.take(rows) for column in doc_columns), *shingle_columns],
                    column_names[:-1],
                )
                for chunk in slice_by_size(
                    words.ends[ends - 1] - words.starts[starts], MAX_SLICE_BYTES
                ):
                    yield candidates[chunk].append_column(
                        "context",
                        _extract_word_lists(words, starts[chunk], ends[chunk]),
                    )

    keyed_texts = texts.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    return keyed_texts.mapInArrow(scan_documents, _PROBES_SCHEMA)


def _build_bloom_filter(tokens: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter in which each ``token`` sets two bits of one cell."""

    def build_bit_mask(shift: int) -> Column:
        return expr(f"shiftleft(1L, int(shiftright(token, {shift}) & 63))")

    cell_index = col("token").bitwiseAND(_BLOOM_FILTER_CELLS - 1)
    nonzero_cells = (
        tokens.groupBy(cell_index)
        .agg(bit_or(build_bit_mask(52).bitwiseOR(build_bit_mask(58))))
        .toArrow()
    )
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(cells)


def _find_candidate_shingles(
    words: Words, bloom_filter: np.ndarray, widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and hashes of the shingles that pass the Bloom filter."""
    for width in widths:
        shingle_starts, tokens = words.shingles(width)
        tokens = tokens.view(np.int64)
        cells = bloom_filter[tokens & (_BLOOM_FILTER_CELLS - 1)]
        hit_indices = np.flatnonzero(
            (cells >> (tokens >> 52 & 63)) & (cells >> (tokens >> 58 & 63)) & 1
        )
        yield width, shingle_starts[hit_indices], tokens[hit_indices]


def _extract_word_lists(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    word_indices = concat_ranges(starts, ends - starts)
    word_bytes = extract_byte_ranges(
        words.data,
        words.starts[word_indices],
        words.ends[word_indices] - words.starts[word_indices],
    )
    return build_list_array(word_bytes, ends - starts)
