"""Term dictionaries and vocabulary statistics for the tokenized corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, to_date

from topicloom.operators import dictionary, sketches
from topicloom.plans import inputs
from topicloom.runtime import checkpoint, resolve_output_dir


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each term a zero-based id, with its document frequency ``df`` and corpus frequency ``cf``."""
    return dictionary.build_dictionary(inputs.token_documents(spark, data_dir)).drop(
        "first_doc"
    )


def prune_dictionary(
    spark: SparkSession, data_dir: str, min_df: int = 2, max_terms: int = 5000
) -> DataFrame:
    """Prune the dictionary to the top ``max_terms`` terms by document frequency.

    Terms in fewer than ``min_df`` documents are always dropped. Use ``old_id`` to remap existing bags of words.
    """
    pruned_df = dictionary.prune_dictionary(
        build_dictionary(spark, data_dir), min_df, max_terms
    )
    return pruned_df.select("term", "term_id", "old_id", "df", "cf")


def extend_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = inputs.CUTOFF,
) -> DataFrame:
    """Persist a dictionary of the documents before the cutoff, then extend it with the later documents.

    Existing ids are stable; ``is_new`` flags the terms appended after them. Rerunning with the same
    ``output`` adds only the documents that have arrived since the previous run.
    """
    old_docs, new_docs = inputs.old_and_new_documents(spark, data_dir, cutoff=cutoff)
    store = dictionary.IncrementalDictionary(
        spark, resolve_output_dir(spark, output, "extend_dictionary")
    )
    store.add_unseen(old_docs, "old")
    store.add_unseen(new_docs, "new")
    return store.read().selectExpr(
        "term", "term_id", "startswith(first_load, 'new') AS is_new", "df", "cf"
    )


def merge_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dictionary per collection and return the mapping from its ids to corpus-wide ids.

    The mapping allows bags of words that were encoded per collection to be combined.
    """
    docs = inputs.token_documents(spark, data_dir, "collection_id")
    local_dictionaries = dictionary.build_dictionary(docs, ["collection_id"])
    return dictionary.merge_dictionaries(local_dictionaries, ["collection_id"])


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``bag`` of term ids and counts, along with its total term count."""
    docs = inputs.token_documents(spark, data_dir)
    bags = dictionary.bag_of_words(docs, dictionary.build_dictionary(docs))
    return bags.withColumn(
        "n_terms", aggregate("bag.tf", lit(0).cast("bigint"), lambda acc, tf: acc + tf)
    )


def unknown_term_rates(
    spark: SparkSession, data_dir: str, cutoff: str = inputs.CUTOFF
) -> DataFrame:
    """Compute the daily out-of-vocabulary rate from the cutoff on, against the pre-cutoff dictionary.

    A rising ``unknown_share`` indicates that the dictionary needs refitting. ``n_lost`` counts non-empty
    documents whose terms are all out of vocabulary.
    """
    added_on = to_date("added_at").alias("added_on")
    old_docs, new_docs = inputs.old_and_new_documents(
        spark, data_dir, added_on, cutoff=cutoff
    )
    return dictionary.unknown_term_rates(
        new_docs, checkpoint(dictionary.term_statistics(old_docs)), "added_on"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct term counts using sketches.

    The estimates are accurate to about 1% and are much cheaper than building a dictionary.
    """
    docs = inputs.token_documents(
        spark, data_dir, to_date("added_at").alias("added_on")
    )
    return sketches.vocabulary_growth(docs, "added_on")


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Use a sketch to find the terms that account for at least ``share`` of all occurrences.

    ``is_listed`` flags existing stop words; the remaining terms are candidates for the stop word list.
    """
    frequent_df = sketches.frequent_terms(
        inputs.token_documents(spark, data_dir), share
    )
    return frequent_df.withColumn(
        "is_listed", col("term").isin(inputs.english_stop_words(spark, data_dir))
    )
