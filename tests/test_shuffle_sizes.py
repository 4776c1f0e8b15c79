"""Code paths for large inputs return correct results with low shuffle volume."""

import json
import random
import tempfile
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from tests.brute_force import ExactModel, dense
from tests.support import collect_sorted_rows
from topicloom.operators import tfidf
from topicloom.operators.joins import BROADCAST_LIMIT_KEY
from topicloom.runtime import checkpoint

N_TOPICS = 156


@contextmanager
def traffic(spark):
    """Measure the shuffle bytes and rows written by the enclosed jobs, using a dedicated event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    writes = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    metrics.bytes = sum(write["Shuffle Bytes Written"] for write in writes)
    metrics.rows = sum(write["Shuffle Records Written"] for write in writes)


def generate_long_tail_corpus(n_docs, n_terms=2000, seed=0):
    """Generate 40-term documents with a Zipf-like term distribution."""
    rng = random.Random(seed)
    cum_weights = np.cumsum(1 / np.arange(3, n_terms + 3)).tolist()
    return [
        [
            f"w{term}"
            for term in rng.choices(range(n_terms), cum_weights=cum_weights, k=40)
        ]
        for _ in range(n_docs)
    ]


def create_documents_df(spark, corpus, first_id=0):
    return spark.createDataFrame(
        list(enumerate(corpus, first_id)), "doc_id bigint, terms array<string>"
    )


def collect_loadings(model):
    return np.array(
        [row["loadings"] for row in collect_sorted_rows(model.terms, "term")]
    )


def test_shuffles_only_rare_terms_when_model_exceeds_broadcast_limit(spark, configure):
    corpus = generate_long_tail_corpus(1000)
    model = checkpoint(tfidf.fit_idf(create_documents_df(spark, corpus)))
    docs = create_documents_df(
        spark, [*corpus, [], None, ["unknown", None, "w1", "w1999", "w1999"]]
    )
    docs = docs.union(docs.filter("doc_id < 10"))

    def collect_weights():
        weights_df = tfidf.apply_tfidf(docs, model)
        return weights_df.dtypes, Counter(
            (*row[:3], round(row.weight, 10)) for row in weights_df.collect()
        )

    expected = collect_weights()
    configure(BROADCAST_LIMIT_KEY, 45_000)
    with traffic(spark) as shuffle_metrics:
        assert collect_weights() == expected
    assert shuffle_metrics.rows < expected[1].total() / 2
