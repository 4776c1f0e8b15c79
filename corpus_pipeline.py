"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the columns of ``docs``. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --input TABLES --output FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from topicloom.llm import tables
from topicloom.llm.decontamination import drop_contaminated
from topicloom.llm.jaccard import drop_near_duplicates
from topicloom.llm.secret_scan import MASK, redact_secrets
from topicloom.llm.sentence_pieces import encode_pieces
from topicloom.runtime import create_session, resolve_output_dir, repartition_if_needed
from topicloom.sources.tables import write_results


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as an empty string."""
    return tables.build_quality_model(docs, sf_dir).accepted(
        repartition_if_needed(docs, "doc_id"), tables.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Rows with a null ID are retained."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, tables.read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    path_col = "source" if "source" in docs.columns else None
    redacted_df = redact_secrets(
        docs, tables.build_secret_model(docs), path_col, counts=False
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn(
        "n_chars",
        when(col("text").contains(MASK), text_length).otherwise(col("n_chars")),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` for each row. ``ids`` ends with the EOS token, even for null text."""
    encoded_df = encode_pieces(
        repartition_if_needed(docs.select("doc_id", "text"), "doc_id"),
        tables.load_piece_model(),
    )
    return encoded_df.selectExpr("doc_id", "ids", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet output that the next stage reads."""
    base_dir = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_results(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a table per stage"
    )
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.input, arguments.output)
