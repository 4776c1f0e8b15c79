"""Streaming jobs that apply a pretrained model to incoming ``doc_id, terms`` documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.topics import VECTOR_TYPE
from topicloom.operators.lsi import TopicModel, apply_lsi
from topicloom.operators.retrieval import match_scores
from topicloom.operators.tfidf import apply_tfidf
from topicloom.sources.loads import AppendTable
from topicloom.streaming.common import start_foreach_batch


class DocumentVectors:
    """Project documents into a saved model's topic space and append them to the ``vectors`` table."""

    def __init__(self, spark: SparkSession, output: str, model: TopicModel):
        schema = f"doc_id bigint, n_weights int, vector {VECTOR_TYPE}, sq_length double"
        self.output = output
        self.model = model
        self.vectors = AppendTable(spark, f"{output}/vectors", schema)

    def start(self, docs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start projecting a stream of documents."""
        return start_foreach_batch(
            docs.select("doc_id", "terms"), self._add, self.output, interval
        )

    def _add(self, docs: DataFrame, label: str) -> None:
        self.vectors.append(apply_lsi(docs, self.model).vectors(), label)


class SearchAlerts:
    """Append to ``alerts`` each document-search pair with cosine similarity of at least ``threshold``.

    ``searches`` holds ``search_id, term, weight``, weighted with the same ``idf`` as the documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        idf: DataFrame,
        searches: DataFrame,
        threshold: float = 0.1,
    ):
        schema = "search_id bigint, doc_id bigint, added_at timestamp_ntz, score double"
        self.output = output
        self.idf = idf
        self.searches = searches
        self.threshold = threshold
        self.alerts = AppendTable(spark, f"{output}/alerts", schema)

    def start(self, docs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start matching a stream of documents, which must also have an ``added_at`` column."""
        return start_foreach_batch(
            docs.select("doc_id", "added_at", "terms"), self._add, self.output, interval
        )

    def _add(self, docs: DataFrame, label: str) -> None:
        scores = match_scores(apply_tfidf(docs, self.idf), self.searches)
        self.alerts.append(scores.filter(F.round("score", 9) >= self.threshold), label)
