"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    make_valid_utf8,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def sanitize_text(column: Column | str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def stash_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns` to `rows`, renaming the input columns to avoid name collisions."""
    stashed_names = [f"_input{position}" for position in range(len(rows.columns))]
    return rows.select("*", *working_columns.values()).toDF(
        *stashed_names, *working_columns
    )


def get_stashed_column(original: DataFrame, name: str) -> Column:
    """Return column `name` of `original` within a DataFrame produced by `stash_columns`."""
    return col(f"_input{[column.lower() for column in original.columns].index(name)}")


def restore_columns(
    rows: DataFrame, original: DataFrame, /, *names: str, **outputs: Column
) -> DataFrame:
    """Undo `stash_columns(original)`, keeping the working columns `names` and adding `outputs`."""
    outputs = {name: col(name) for name in names} | outputs
    inputs = [
        col(f"_input{position}").alias(name)
        for position, name in enumerate(original.columns)
        if name.lower() not in outputs
    ]
    return rows.select(*inputs, *(value.alias(name) for name, value in outputs.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Inside a lambda, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles in each pass. Appending one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda item, i: when(i < stride, item).otherwise(
                combine(acc[i - stride], item)
            ),
        )

    return let(
        values, lambda items: aggregate(_powers_of_two(size(items)), items, scan_step)
    )


def sorted_contains(items: Column, target: Column) -> Column:
    """Check whether an ascending array contains `target`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(items, index + step) <= target, index + step).otherwise(index)

    position = aggregate(reverse(_powers_of_two(size(items))), lit(0), advance)
    return get(items, position).eqNullSafe(target)


def _powers_of_two(limit: Column) -> Column:
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int"))
