"""Streaming plans that process all available input files.

Rerunning a plan with the same ``output`` resumes the stream and processes only new files. With a trigger
``interval`` such as ``"1 minute"``, a plan blocks and keeps polling for new files.
"""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.lsi import TopicModel, fit_lsi
from topicloom.operators.tfidf import IDF_SCHEMA, fit_idf
from topicloom.plans import inputs
from topicloom.runtime import resolve_output_dir
from topicloom.sources.loads import AppendTable
from topicloom.sources.tables import stream_table
from topicloom.streaming.documents import DocumentVectors, SearchAlerts
from topicloom.streaming.lines import LineChunks, TermCounts, UploadVectors
from topicloom.streaming.scores import DailyMeans, RunningMeans


def stream_vectorize_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append chunk vectors for each incoming upload, including those later superseded.

    Uploads that cannot be decoded are quarantined without failing the stream.
    """
    output_dir = resolve_output_dir(spark, output, "stream_vectorize_uploads")
    job = UploadVectors(spark, output_dir, inputs.english_stop_words(spark, data_dir))
    job.start(
        stream_table(spark, data_dir, "stored_files"), interval
    ).awaitTermination()
    return job.vectors.read()


def stream_field_means(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the stored field means with incoming score sheets."""
    job = RunningMeans(spark, resolve_output_dir(spark, output, "stream_field_means"))
    job.start(
        stream_table(spark, data_dir, "score_sheets"), interval
    ).awaitTermination()
    return job.means.read()


def stream_daily_field_means(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the stored field means per exam day with deduplicated score sheets.

    Sheets that have no date or arrive more than 72 hours after the exam are quarantined.
    """
    job = DailyMeans(
        spark, resolve_output_dir(spark, output, "stream_daily_field_means")
    )
    job.start(
        stream_table(spark, data_dir, "score_sheets"), interval
    ).awaitTermination()
    return job.means.read().drop("score_sum")


def stream_term_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the stored term frequencies with deduplicated incoming lines.

    Returns the frequencies with the IDF computed from the current line count.
    """
    output_dir = resolve_output_dir(spark, output, "stream_term_counts")
    job = TermCounts(spark, output_dir, inputs.english_stop_words(spark, data_dir))
    job.start(
        stream_table(spark, data_dir, "corpus_lines"), interval
    ).awaitTermination()
    return job.read()


def stream_chunk_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group each source's incoming lines into five-line chunks.

    Returns both complete and partial chunks, distinguished by ``is_full``.
    """
    job = LineChunks(spark, resolve_output_dir(spark, output, "stream_chunk_lines"))
    job.start(
        stream_table(spark, data_dir, "corpus_lines"), interval
    ).awaitTermination()
    return job.read()


def stream_project_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    cutoff: str = inputs.CUTOFF,
) -> DataFrame:
    """Append a topic vector for each document added on or after the cutoff.

    The first run fits the model on the earlier documents, and later runs reuse it.
    """
    output_dir = resolve_output_dir(spark, output, "stream_project_documents")
    try:
        model = TopicModel.load(spark, f"{output_dir}/model")
    except FileNotFoundError:
        training_docs, _ = inputs.old_and_new_documents(
            spark, data_dir, cutoff=cutoff, as_stored=True
        )
        model = fit_lsi(training_docs).save(f"{output_dir}/model")
    job = DocumentVectors(spark, output_dir, model)
    job.start(
        _stream_new_documents(spark, data_dir, cutoff), interval
    ).awaitTermination()
    return job.vectors.read()


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    cutoff: str = inputs.CUTOFF,
) -> DataFrame:
    """Append an alert for each pair of new document and saved search with cosine similarity of at least 0.1.

    The first run fits the IDF weights on the documents before the cutoff, and later runs reuse them.
    """
    output_dir = resolve_output_dir(spark, output, "stream_search_alerts")
    idf_table = AppendTable(spark, f"{output_dir}/idf", IDF_SCHEMA)
    if not idf_table.loads():
        training_docs, _ = inputs.old_and_new_documents(spark, data_dir, cutoff=cutoff)
        idf_table.replace(fit_idf(training_docs))
    idf = idf_table.read()
    job = SearchAlerts(
        spark, output_dir, idf, inputs.search_weights(spark, data_dir, idf)
    )
    job.start(
        _stream_new_documents(spark, data_dir, cutoff), interval
    ).awaitTermination()
    return job.alerts.read()


def _stream_new_documents(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    docs_stream = stream_table(spark, data_dir, "token_docs")
    return inputs.with_tokens_as_terms(docs_stream.filter(inputs.is_new(cutoff=cutoff)))
