"""Input table readers and model builders for the training-data jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from topicloom.llm.quality import QualityModel, fit_quality_model
from topicloom.llm.secret_examples import generate_seed_findings
from topicloom.llm.secret_scan import SecretModel, build_ngram_dictionary
from topicloom.llm.sentence_pieces import PieceModel
from topicloom.sources.tables import escape_glob

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality classifier on ``docs`` using the ``labels`` table, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def build_secret_model(docs: DataFrame) -> SecretModel:
    """Fit a secret scanner on the seed findings, using an n-gram dictionary built from ``docs``."""
    dictionary = build_ngram_dictionary(docs)
    return SecretModel.fit(
        generate_seed_findings(docs.sparkSession, dictionary), dictionary
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model with a 32,000-token vocabulary."""
    return PieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
