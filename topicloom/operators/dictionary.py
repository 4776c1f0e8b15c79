"""Term dictionaries with dense ids and frequencies, built from ``doc_id, terms`` documents.

Ids are ordered by the first document containing the term and then by code point, so they are
independent of partitioning and of token order within a document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from topicloom.operators.joins import lookup_join
from topicloom.operators.ordering import number_rows
from topicloom.operators.tfidf import term_counts
from topicloom.runtime import checkpoint, partition_by
from topicloom.sources.loads import AppendTable, KeyedTable

_ID_ORDER = ["first_doc", "term"]


def term_statistics(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each term's ``first_doc``, document frequency ``df`` and collection frequency ``cf``."""
    return (
        term_counts(docs)
        .groupBy(*by, "term")
        .agg(
            F.min("doc_id").alias("first_doc"),
            count("*").alias("df"),
            F.sum("tf").alias("cf"),
        )
    )


def build_dictionary(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a ``term, term_id, df, cf, first_doc`` dictionary over all documents or per ``by`` group."""
    numbered_terms = number_rows(term_statistics(docs, by), _ID_ORDER, "term_id", by)
    return numbered_terms.select(*by, "term", "term_id", "df", "cf", "first_doc")


def prune_dictionary(dictionary: DataFrame, min_df: int, max_terms: int) -> DataFrame:
    """Keep the top ``max_terms`` terms by document frequency among those in at least ``min_df`` documents.

    The remaining terms get new dense ids in their original order; ``old_id`` is the previous id.
    """
    top_terms = (
        dictionary.filter(col("df") >= min_df)
        .withColumnRenamed("term_id", "old_id")
        .orderBy(desc("df"), "old_id")
        .limit(max_terms)
    )
    return number_rows(top_terms, ["old_id"], "term_id")


def merge_dictionaries(dictionaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Map each group's ``local_id`` to a global ``term_id`` across all groups.

    Only the per-group dictionaries are read, but the ids match those of a single build over all documents.
    """
    global_stats = dictionaries.groupBy("term").agg(
        F.min("first_doc").alias("first_doc"), F.sum("df").alias("df")
    )
    global_terms = number_rows(global_stats, _ID_ORDER, "term_id").select(
        "term", "term_id", "df"
    )
    local_terms = dictionaries.select(
        *by, "term", col("term_id").alias("local_id"), col("df").alias("local_df")
    )
    return lookup_join(local_terms, global_terms, ["term"], "df").select(
        *local_terms.columns, "term_id", "df"
    )


def with_term_ids(term_rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``term_id`` of each row's ``term``, dropping rows with out-of-vocabulary terms."""
    term_ids = dictionary.select("term", "term_id", "df")
    return lookup_join(term_rows, term_ids, ["term"], "df").drop("df")


def to_vectors(
    entries: DataFrame, docs: DataFrame, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each document's entries into an array of ``fields`` structs, sorted by the first field.

    Every document in ``docs`` gets a row; documents without entries get ``[]``.
    """
    vectors = entries.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*fields))).alias(output_col)
    )
    empty_vector = array().cast(vectors.schema[output_col].dataType)
    joined = docs.select("doc_id").join(vectors, "doc_id", "left")
    return joined.withColumn(output_col, coalesce(output_col, empty_vector))


def bag_of_words(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Convert each document to a ``bag`` of ``(term_id, tf)`` sorted by id, ignoring out-of-vocabulary terms."""
    counts = with_term_ids(
        term_counts(partition_by(docs.select("doc_id", "terms"), "doc_id")), dictionary
    )
    return to_vectors(counts, docs, ["term_id", "tf"], "bag")


def unknown_term_rates(docs: DataFrame, vocabulary: DataFrame, by: str) -> DataFrame:
    """Compute out-of-vocabulary statistics for each ``by`` group against a ``term, df`` vocabulary."""
    counts = term_counts(docs.select("doc_id", by, "terms"))
    matched_counts = lookup_join(
        counts, vocabulary.select("term", "df"), ["term"], "df"
    )
    group_sizes = docs.groupBy(by).agg(
        count("*").alias("n_docs"),
        count_if(size("terms") > 0).alias("filled_docs"),
        F.sum(size("terms")).alias("n_terms"),
    )
    distinct_counts = counts.groupBy(by).agg(count_distinct("term").alias("distinct"))
    coverage = matched_counts.groupBy(by).agg(
        F.sum("tf").alias("known_terms"),
        count_distinct("term").alias("known_distinct"),
        count_distinct("doc_id").alias("known_docs"),
    )
    n_unknown = col("n_terms") - col("known_terms")
    return (
        group_sizes.join(distinct_counts, by, "left")
        .join(coverage, by, "left")
        .fillna(0, ["distinct", "known_terms", "known_distinct", "known_docs"])
        .select(
            by,
            "n_docs",
            "n_terms",
            n_unknown.alias("n_unknown"),
            (col("distinct") - col("known_distinct")).alias("n_unknown_distinct"),
            (col("filled_docs") - col("known_docs")).alias("n_lost"),
            try_divide(n_unknown, "n_terms").alias("unknown_share"),
        )
    )


class IncrementalDictionary:
    """A dictionary that is updated incrementally and keeps existing term ids stable across loads."""

    SCHEMA = "term string, term_id bigint, df bigint, cf bigint, first_load string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, ["term"])
        self.counted = AppendTable(spark, f"{path}/counted", "doc_id bigint")

    def add(self, docs: DataFrame, label: str) -> None:
        """Update the dictionary with a load of documents. Repeating a ``label`` is a no-op."""
        if self.table.holds(label):
            return
        stored_terms = self.read().withColumnsRenamed(
            {"df": "stored_df", "cf": "stored_cf"}
        )
        next_id = self.table.read_with_load().agg(F.max("term_id") + 1).first()[0] or 0
        incoming_terms = checkpoint(
            term_statistics(docs).join(stored_terms, "term", "left")
        )
        updated_terms = incoming_terms.filter(isnotnull("term_id")).withColumns(
            {"df": col("df") + col("stored_df"), "cf": col("cf") + col("stored_cf")}
        )
        new_terms = number_rows(
            incoming_terms.filter(isnull("term_id")), _ID_ORDER, "term_id"
        ).withColumns({"term_id": col("term_id") + next_id, "first_load": lit(label)})
        self.table.upsert(updated_terms.unionByName(new_terms), label)

    def add_unseen(self, docs: DataFrame, label_prefix: str) -> None:
        """Add the documents that no previous call has processed, as a load labelled ``<label_prefix>-<number>``.

        The load's document ids are written first, so an interrupted call is resumed by the next
        call with the same ``label_prefix``.
        """
        new_doc_ids = docs.select("doc_id").join(
            self.counted.read(), "doc_id", "left_anti"
        )
        self.counted.append(new_doc_ids, f"{label_prefix}-{len(self.counted.loads())}")
        for load in self.counted.loads():
            if load.label.rpartition("-")[0] == label_prefix:
                self.add(
                    docs.join(
                        self.counted.read_with_load([load]), "doc_id", "left_semi"
                    ),
                    load.label,
                )

    def read(self) -> DataFrame:
        """Return every term with its id, its frequencies and the label of the load that introduced it."""
        return self.table.read()
