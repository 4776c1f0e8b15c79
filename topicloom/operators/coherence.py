"""NPMI topic coherence, based on the co-occurrence of each topic's top terms (Bouma, 2009; Lau et al., 2014)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from topicloom.functions.arrays import Batches, from_matrix, build_list_array
from topicloom.functions.topics import EPSILON
from topicloom.operators.lsi import TopicModel


def topic_coherence(model: TopicModel, docs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``topic, sigma``, the ``top_n`` top ``terms`` and their ``coherence`` in ``docs``.

    Coherence is the mean normalized pointwise mutual information (NPMI) over all term pairs: 1 if they only
    occur together, 0 if they are independent and -1 if they never co-occur. It is null for fewer than two terms.
    """
    n_topics = len(model.sigmas)
    top_terms = (
        model.top_terms(n_topics, top_n)
        .toArrow()
        .sort_by([("topic", "ascending"), ("rank", "ascending")])
    )
    terms = top_terms["term"].combine_chunks()
    terms_per_topic = len(top_terms) // max(n_topics, 1)
    cooccurrences = _count_cooccurrences(docs, terms, n_topics, terms_per_topic)
    n_docs, (i, j) = docs.count(), np.triu_indices(terms_per_topic, 1)
    joint = cooccurrences[:, i, j]
    expected = cooccurrences[:, i, i] * cooccurrences[:, j, j] / max(n_docs, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        npmi = np.select(
            [joint == 0, joint == n_docs],
            [-1, 1],
            np.log(joint / expected) / np.log(n_docs / joint),
        )
    means = npmi.sum(axis=1) / max(len(i), 1)
    columns = {
        "topic": np.arange(n_topics, dtype=np.int32),
        "sigma": model.sigmas,
        "terms": build_list_array(terms, np.full(n_topics, terms_per_topic)),
        "coherence": pa.array(
            np.where(abs(means) < EPSILON, 0.0, means),
            mask=np.full(n_topics, terms_per_topic < 2),
        ),
    }
    return docs.sparkSession.createDataFrame(pa.table(columns))


def _count_cooccurrences(
    docs: DataFrame, terms: pa.Array, n_topics: int, n_terms: int
) -> np.ndarray:
    """Count the documents containing each pair of a topic's ``n_terms`` terms. Each task emits one row."""
    encoded_terms = terms.dictionary_encode()
    topic_term_indices = encoded_terms.indices.to_numpy().reshape(n_topics, n_terms)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((n_topics, n_terms, n_terms), np.int64)
        for batch in batches:
            term_indices = pc.index_in(
                batch["terms"].flatten(), encoded_terms.dictionary
            )
            doc_indices = (
                batch["terms"].value_parent_indices().filter(term_indices.is_valid())
            )
            term_doc_mask = np.zeros((len(encoded_terms.dictionary), len(batch)), bool)
            term_doc_mask[
                term_indices.drop_null().to_numpy(), doc_indices.to_numpy()
            ] = True
            bitsets = np.packbits(term_doc_mask, axis=1)[topic_term_indices]
            for i in range(n_terms):
                counts[:, i] += np.bitwise_count(bitsets & bitsets[:, [i]]).sum(
                    axis=2, dtype=np.int64
                )
        yield pa.record_batch({"counts": from_matrix(counts.reshape(1, counts.size))})

    partials = (
        docs.select("terms")
        .mapInArrow(count_partition, "counts array<bigint>")
        .select(posexplode("counts"))
    )
    positions, sums = (
        column.to_numpy()
        for column in partials.groupBy("pos").sum("col").toArrow().columns
    )
    return (
        np.bincount(positions, sums, n_topics * n_terms * n_terms)
        .astype(float)
        .reshape(n_topics, n_terms, n_terms)
    )
