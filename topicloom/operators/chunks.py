"""Split ordered rows into numbered, fixed-size chunks and apply functions to each chunk."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from topicloom.operators.ordering import number_rows

CHUNK_SIZE = 5


def with_chunk_columns(lines: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Derive ``chunk_id, pos, chunk_size`` from ``line_no`` and ``n_lines``, then drop ``n_lines``."""
    chunk_size = least(col("n_lines") - col("chunk_id") * size, lit(size)).cast("int")
    return (
        _with_chunk_positions(lines, size)
        .withColumn("chunk_size", chunk_size)
        .drop("n_lines")
    )


def assign_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    size: int = CHUNK_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``line_no, chunk_id, pos, chunk_size``, computed within each ``by`` group.

    Only the last chunk of a group can be smaller than ``size``, even if ``order_by`` values have gaps.
    """
    return with_chunk_columns(
        number_rows(df, order_by, "line_no", by, total="n_lines"), size
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[list], Sequence],
    column: str,
    result: str,
    result_type: DataType,
    order_by: Sequence[str],
    size: int = CHUNK_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each chunk's ``column`` values, passed as a list in input order.

    Each returned item becomes a row of ``by, chunk_id, pos, order_by, result``. The ``order_by``
    columns come from the input row at the same position and are null if there is no such row.
    """
    arrow_type = to_arrow_type(ArrayType(result_type))

    def apply_to_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array([list(func(chunk)) for chunk in chunks.to_pylist()], arrow_type)

    values_df = df.select(*by, *order_by, col(column).alias("_value"))
    chunk_rows = sort_array(collect_list(struct("pos", *order_by, "_value"))).alias(
        "_members"
    )
    results = arrow_udf(apply_to_chunks, ArrayType(result_type))(col("_members._value"))
    source_row = get("_members", "pos")
    return (
        _with_chunk_positions(number_rows(values_df, order_by, "line_no", by), size)
        .groupBy(*by, "chunk_id")
        .agg(chunk_rows)
        .select("*", posexplode(results).alias("pos", result))
        .select(
            *by,
            "chunk_id",
            "pos",
            *[source_row[key].alias(key) for key in order_by],
            result,
        )
    )


def _with_chunk_positions(lines: DataFrame, size: int) -> DataFrame:
    if size < 1:
        raise ValueError(f"a chunk must hold at least one line, not {size}")
    return lines.withColumns(
        {
            "chunk_id": expr(f"line_no div {size:d}"),
            "pos": expr(f"int(line_no % {size:d})"),
        }
    )
