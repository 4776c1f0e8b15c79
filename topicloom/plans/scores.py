"""Plans for computing totals, means and distributions of exam scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicloom.functions.scores import TOTAL_FIELD, sum_scores
from topicloom.operators import records, sketches
from topicloom.operators.corrections import ScoreTable
from topicloom.operators.joins import salted_join
from topicloom.plans import inputs
from topicloom.runtime import checkpoint, distinct_rows, resolve_output_dir
from topicloom.sources.feed import load_messages
from topicloom.sources.tables import read_table, write_results

SUBJECTS = ("reading", "arithmetic", "science", "civics")
PERCENTS = (10, 25, 50, 75, 90, 99)


def field_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each score sheet's total and write the mean of each field, including the total.

    Each mean covers the ``n`` sheets that have the field. Rows are not deduplicated.
    """
    return _write_means(
        _read_sheets(spark, data_dir), resolve_output_dir(spark, output, "field_means")
    )


def field_means_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute :func:`field_means` for the wide-format table, which has one column per subject."""
    return _write_means(
        _read_grid(spark, data_dir),
        resolve_output_dir(spark, output, "field_means_wide"),
    )


def field_means_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute :func:`field_means` for the valid records in the deduplicated feed."""
    output_dir = resolve_output_dir(spark, output, "field_means_from_feed")
    return _write_means(
        load_score_records(spark, data_dir, output_dir).filter("status = 'ok'"),
        output_dir,
    )


def load_score_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the feed strictly, storing valid records and quarantining invalid messages.

    Returns each distinct message's ``status``, along with its ``scores`` when the status is ``ok``.
    """
    feed = read_table(spark, data_dir, "score_feed").select("message_id", "payload")
    output_dir = resolve_output_dir(spark, output, "load_score_records")
    return load_messages(distinct_rows(feed, "message_id"), f"{output_dir}/messages")


def add_row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each score sheet's ``total``, both as a column and as an entry in its ``scores`` map."""
    sheets = records.add_row_total(_read_sheets(spark, data_dir))
    return sheets.select(
        "sheet_id", "scores", col("scores")[TOTAL_FIELD].alias("total")
    )


def melt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheets and the grid into one row per score; ``origin`` identifies the source table."""

    def melt_with_origin(df: DataFrame, origin: str, id_col: str) -> DataFrame:
        labelled = df.withColumns({"origin": lit(origin), "record_id": col(id_col)})
        return records.melt(labelled, ["origin", "record_id", "school_id"])

    sheets = melt_with_origin(_read_sheets(spark, data_dir), "sheet", "sheet_id")
    return sheets.unionByName(
        melt_with_origin(_read_grid(spark, data_dir), "grid", "entry_id")
    )


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the scores in ascending order per school, exam and field."""
    group_cols = ["school_id", "exam_code"]
    return records.group_values(
        records.melt(_read_sheets(spark, data_dir), group_cols),
        [*group_cols, "field_name"],
    )


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of each field and the total per school and exam."""
    return records.field_means(
        _read_sheets(spark, data_dir), ["school_id", "exam_code"]
    )


def field_means_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the mean of each field and the total at three levels: ``school``, ``district`` and ``all``.

    Sheets are weighted equally at every level, so larger schools contribute more than smaller ones.
    """
    per_school = records.field_means(_read_sheets(spark, data_dir), ["school_id"])
    with_district = salted_join(
        per_school,
        read_table(spark, data_dir, "schools"),
        ["school_id"],
        "field_name",
        "left",
    )
    levels = {"school": ["district", "school_id"], "district": ["district"], "all": []}
    return records.roll_up_means(with_district, levels).drop("score_sum")


def merge_score_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the score sheets and apply the correction log to them in batches.

    Returns every sheet with its final scores and total. Corrections to unknown sheets are kept in
    ``<output>/unmatched``.
    """
    table = ScoreTable(spark, resolve_output_dir(spark, output, "merge_score_fixes"))
    table.add(_read_sheets(spark, data_dir))
    for batch in inputs.split_into_loads(
        read_table(spark, data_dir, "score_fixes"), "fix_id"
    ):
        table.apply(batch)
    return table.read()


def field_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, exact median and standard deviation of each field and the total, per exam."""
    scores = records.melt_with_total(_read_sheets(spark, data_dir), ["exam_code"])
    return records.spread_by_key(scores, ["exam_code", "field_name"])


def rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sheet's total within its exam, both overall and within its school.

    Ties share a rank, and ``share_below`` is the fraction of the exam's sheets with a lower total.
    """
    columns = [
        "sheet_id",
        "exam_code",
        "school_id",
        sum_scores("scores").alias("total"),
    ]
    totals = checkpoint(_read_sheets(spark, data_dir).select(columns).distinct())
    ranked = records.with_rank_stats(totals, ["exam_code"], "total", "in_exam")
    ranked = records.with_rank_stats(
        ranked, ["exam_code", "school_id"], "total", "in_school"
    )
    return ranked.select(
        *totals.columns,
        col("in_exam.rank").alias("exam_rank"),
        col("in_school.rank").alias("school_rank"),
        "in_exam.share_below",
    )


def field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of fields that co-occur on at least one sheet."""
    return records.field_correlations(_read_sheets(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate percentiles listed in ``PERCENTS`` for each field and the total."""
    scores = records.melt_with_total(_read_sheets(spark, data_dir))
    return sketches.score_percentiles(scores, ["field_name"], PERCENTS)


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_sheets")


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.from_columns(read_table(spark, data_dir, "score_grid"), SUBJECTS)


def _write_means(df: DataFrame, output_dir: str) -> DataFrame:
    return write_results(
        records.field_means(df).drop("score_sum"), f"{output_dir}/means"
    )
