"""Small general-purpose column helpers."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_default(value: ColumnOrName, default: str | int | float | bool) -> Column:
    """Replace nulls with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    text = as_column(text)
    return F.when(text != "", text)


def array_size_or_zero(items: ColumnOrName) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return or_default(F.array_size(items), 0).cast("bigint")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per row.

    The optimizer inlines a column's expression into every filter that references it, so a parse or regex
    match would otherwise run several times per row. The generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def is_first_occurrence(*key_columns: str) -> Column:
    """Flag exactly one row for each distinct combination of `key_columns`.

    Unlike `distinct`, this builds no hash table and leaves rows sorted by the key for downstream operations.
    """
    return (
        F.row_number().over(Window.partitionBy(*key_columns).orderBy(key_columns[-1]))
        == 1
    )
