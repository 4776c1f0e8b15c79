"""Expressions on score records: maps from field names to integers, where null means absent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    create_map,
    lit,
    map_concat,
    map_filter,
    map_values,
    raise_error,
    try_add,
)

# The name of the field that holds a record's total.
TOTAL_FIELD = "合計"


def drop_null_scores(scores: Column | str) -> Column:
    """A record without its null scores. A null record is empty."""
    present = map_filter(scores, lambda _, score: score.isNotNull())
    return coalesce(present, create_map().cast("map<string,bigint>"))


def sum_scores(scores: Column | str) -> Column:
    """The sum of all of a record's scores, 0 if it has none."""
    zero = lit(0).cast("bigint")
    values = coalesce(map_values(scores), array(zero))
    return fail_on_overflow(
        aggregate(values, zero, lambda total, x: try_add(total, coalesce(x, zero)))
    )


def with_total(scores: Column | str, name: str = TOTAL_FIELD) -> Column:
    """A record with its total under ``name``. An existing total is summed in and then replaced."""
    others = map_filter(drop_null_scores(scores), lambda field, _: field != name)
    return map_concat(others, create_map(lit(name), sum_scores(scores)))


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded on its exact binary value, ties to even, as Python rounds.

    ``round`` and ``bround`` start from the shortest decimal text instead and so turn 2.675, which
    is stored as 2.67499..., into 2.68.
    """
    text = call_function("format_number", total / count, lit(f"0.{'0' * digits}"))
    return text.cast("double") + 0.0


def fail_on_overflow(tried_sum: Column) -> Column:
    """Fail on a ``try_`` sum that overflowed, whether or not the session is in ANSI mode."""
    return coalesce(tried_sum, raise_error("a sum of scores does not fit 64 bits"))
