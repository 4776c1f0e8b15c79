"""Plans that split the lines table into chunks of five and fit a topic model per chunk."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from topicloom.jobs import ResumableVectorizer
from topicloom.operators import chunk_lsi, chunks
from topicloom.plans import inputs
from topicloom.runtime import resolve_output_dir
from topicloom.sources.tables import read_table


def assign_chunks(
    spark: SparkSession, data_dir: str, size: int = chunks.CHUNK_SIZE
) -> DataFrame:
    """Number the distinct lines in id order and assign them to chunks of ``size``.

    Ids have gaps, so row numbers are computed instead of using the ids directly.
    """
    return chunks.assign_chunks(_read_lines(spark, data_dir), ["line_id"], size)


def map_chunks(
    spark: SparkSession, data_dir: str, size: int = chunks.CHUNK_SIZE
) -> DataFrame:
    """Demonstrate :func:`topicloom.operators.chunks.map_chunks` by computing a cumulative text length.

    Chunks are formed within each source, and ``running_chars`` resets for each chunk.
    """
    return chunks.map_chunks(
        _read_lines(spark, data_dir, "source_id", "text").fillna("", ["text"]),
        lambda texts: list(accumulate(map(len, texts))),
        column="text",
        result="running_chars",
        result_type=LongType(),
        order_by=["line_id"],
        size=size,
        by=["source_id"],
    )


def chunk_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's TF-IDF weights, using its chunk's vocabulary and document frequencies.

    Chunk vectors are otherwise hard to interpret, as each chunk's topics are discarded after use.
    """
    return chunk_lsi.chunk_tfidf(*_read_lines_and_stop_words(spark, data_dir))


def fit_chunk_lsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's topics with their singular value ``sigma`` and their ``share`` of the chunk.

    A chunk whose lines all contain the same terms has no topics and produces no rows.
    """
    return chunk_lsi.chunk_topics(*_read_lines_and_stop_words(spark, data_dir))


def chunk_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise squared distances between line vectors within each chunk.

    Unlike the coordinates, the distances do not depend on the orientation of the topic basis.
    """
    return chunk_lsi.chunk_distances(*_read_lines_and_stop_words(spark, data_dir))


def vectorize_chunks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a vector for each distinct line, fitting one topic model per five lines.

    Results are committed incrementally; rerun with the same ``output`` to resume after an interruption.
    If the lines have changed in the meantime, all vectors are recomputed.
    """
    output_dir = resolve_output_dir(spark, output, "vectorize_chunks")
    vectorizer = ResumableVectorizer(
        spark, output_dir, inputs.english_stop_words(spark, data_dir)
    )
    return vectorizer.run(_read_lines(spark, data_dir, "text"))


def _read_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "corpus_lines")
        .select("line_id", *columns)
        .distinct()
    )


def _read_lines_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    lines = chunks.assign_chunks(_read_lines(spark, data_dir, "text"), ["line_id"])
    return lines, inputs.english_stop_words(spark, data_dir)
