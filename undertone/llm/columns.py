"""Column helpers shared by the operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, avoiding per-element evaluation inside lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
