"""A quality classifier: logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). Each task trains on its own shard of
the labeled sample, and the shard weights are averaged (Zinkevich et al., 2010). The model is a
fixed-length vector, so scoring is a sparse dot product per document and needs no shuffle.
"""

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from topicloom.functions.arrays import mark_run_starts
from topicloom.functions.sparse import SparseRows
from topicloom.llm.texts import (
    Words,
    limit_batch_bytes,
    build_byte_classes,
    slice_by_text_bytes,
)
from topicloom.operators.joins import broadcast_if_small
from topicloom.runtime import checkpoint
from topicloom.sources.tables import escape_glob

FEATURE_BITS = 20
MAX_EXAMPLES = 40_000
EXAMPLES_PER_SHARD = 4_000

# Runs of punctuation count as words because they are a strong quality signal.
_WORD_BYTE_CLASSES = build_byte_classes(
    string.whitespace.encode(), string.punctuation.encode()
)
_NGRAM_WIDTHS = (1, 2)
_BIAS_INDEX = 1 << FEATURE_BITS
_WEIGHTS_SCHEMA = "feature bigint, weight double"


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader with learning rates ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3

    def train(self, examples: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
        """Train on ``(feature indices, feature values, label)`` examples and return the weights."""
        linear_accum, squared_accum = np.zeros((2, _BIAS_INDEX + 1))
        for indices, values, label in examples * self.epochs:
            old_accum = squared_accum[indices]
            weights = self._weights(linear_accum[indices], old_accum)
            gradient = (_sigmoid(weights @ values) - label) * values
            squared_accum[indices] = new_accum = old_accum + gradient**2
            linear_accum[indices] += (
                gradient
                - (np.sqrt(new_accum) - np.sqrt(old_accum)) / self.alpha * weights
            )
        return self._weights(linear_accum, squared_accum)

    def _weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = linear_accum.clip(-self.l1, self.l1) - linear_accum
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Set ``output_col`` to the probability of label 1, based only on the full ``text``.

        All rows and other columns are preserved. A text that is null or has no words is scored by the bias alone.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_probability(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), broadcast_weights.value[_BIAS_INDEX])
            for chunk in slice_by_text_bytes(texts):
                features = hash_ngram_features(texts[chunk])
                products = features.values * broadcast_weights.value[features.columns]
                margins[chunk] += np.bincount(features.rows, products, features.n_rows)
            return pa.array(_sigmoid(margins))

        return docs.withColumn(
            output_col, arrow_udf(predict_probability, "double")("text")
        )

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        temp_col = "_" * max(map(len, docs.columns)) + "score"
        return (
            self.score(docs, temp_col).filter(col(temp_col) >= threshold).drop(temp_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nonzero weights as a Parquet table at ``path``, which must not already exist."""
        spark.createDataFrame(
            _weights_to_table(self.weights), _WEIGHTS_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        return cls.from_table(
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(escape_glob(path))
        )

    @classmethod
    def from_table(cls, sparse_weights: DataFrame) -> "QualityModel":
        """Build a model from ``feature, weight`` rows. Missing features get a weight of zero."""
        indices, values = (
            column.to_numpy() for column in sparse_weights.toArrow().columns
        )
        return cls(np.bincount(indices, values, _BIAS_INDEX + 1).astype(float))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on at most ``max_examples`` documents, using ``doc_id, label`` rows with labels of 0 or 1.

    Examples are sampled by a hash of their id. Null labels and labels with no matching document are
    ignored. Multiple labels for an id are averaged, and the lexicographically largest of its texts is used.
    With no examples, every text scores 0.5.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = []
        for batch in limit_batch_bytes(shard.sort_by("draw").to_batches()):
            features = hash_ngram_features(batch["text"])
            for start, length, label in zip(
                features.starts, features.lengths, batch["label"].to_numpy()
            ):
                row_slice = slice(start, start + length)
                indices = np.append(features.columns[row_slice], _BIAS_INDEX)
                values = np.append(features.values[row_slice], 1)
                examples.append((indices, values, label))
        return _weights_to_table(optimizer.train(examples) * len(examples) / n_examples)

    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = checkpoint(
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    n_examples = sample.count()
    n_shards = max(math.ceil(n_examples / EXAMPLES_PER_SHARD), 1)
    shard_weights = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sample), "doc_id")
        .groupBy("doc_id", "draw", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, _WEIGHTS_SCHEMA)
    )
    return QualityModel.from_table(shard_weights.groupBy("feature").sum("weight"))


def hash_ngram_features(texts: pa.Array) -> SparseRows:
    """Return one L2-normalized row per text: the square root of each hashed n-gram's relative frequency."""
    words = _mark_repeated_words(Words.split(texts, _WORD_BYTE_CLASSES))
    row_bits = words.rows << FEATURE_BITS
    ngrams = map(words.shingles, _NGRAM_WIDTHS)
    packed_keys = [
        row_bits[starts] | (hashes >> 64 - FEATURE_BITS).view(np.int64)
        for starts, hashes in ngrams
    ]
    packed_keys = np.sort(np.concatenate(packed_keys))
    run_starts = np.flatnonzero(mark_run_starts(packed_keys))
    lengths = np.bincount(packed_keys[run_starts] >> FEATURE_BITS, minlength=len(texts))
    counts = np.diff(run_starts, append=len(packed_keys))
    return SparseRows(
        lengths,
        packed_keys[run_starts] & (_BIAS_INDEX - 1),
        np.sqrt(counts),
        _BIAS_INDEX,
    ).unit_rows()


def _mark_repeated_words(words: Words) -> Words:
    """Zero the hash of any word that repeats one of the previous two, so the model can learn keyword stuffing."""
    rows, hashes = words.rows, words.hashes.copy()
    for lag in (1, 2):
        is_repeat = words.hashes[lag:] == words.hashes[:-lag]
        hashes[lag:][is_repeat & (rows[lag:] == rows[:-lag])] = 0
    return replace(words, hashes=hashes)


def _weights_to_table(weights: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(weights)
    return pa.table({"feature": indices, "weight": weights[indices]})


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
