"""Column expressions over ``array<double>`` vectors."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    lit,
    rint,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# A vector with a norm below this is numerical noise and is treated as zero.
NORM_EPSILON = 1e-9


def vector_literal(values: Iterable[float]) -> Column:
    entries = ", ".join(f"{float(value)!r}D" for value in values)
    return expr(f"CAST(array({entries}) AS array<double>)")


def zeros(length: int | Column) -> Column:
    return array_repeat(lit(0.0), length)


def dot(left: Column, right: Column) -> Column:
    return aggregate(multiply(left, right), lit(0.0), lambda acc, x: acc + x)


def length(vector: Column) -> Column:
    return _with_norm(vector, lambda l2_norm: l2_norm)


def norm(vector: Column) -> Column:
    """Return the L2 norm, or 0 if it is below ``NORM_EPSILON``."""
    return _with_norm(
        vector, lambda l2_norm: when(l2_norm < NORM_EPSILON, 0.0).otherwise(l2_norm)
    )


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length, or return null if its norm is below ``NORM_EPSILON``."""
    return _with_norm(
        vector,
        lambda l2_norm: when(l2_norm >= NORM_EPSILON, scale(vector, 1 / l2_norm)),
    )


def cosine(query: Column, item: Column) -> Column:
    """Return the cosine similarity, or null if the query is zero or the item's norm is below ``NORM_EPSILON``."""
    return try_divide(dot(query, item), length(query) * norm(item))


def distance(left: Column, right: Column) -> Column:
    return length(zip_with(left, right, lambda a, b: a - b))


def signature(vector: Column) -> Column:
    """Hash a unit vector after rounding, so that duplicates match despite floating-point error."""
    return xxhash64(transform(vector, lambda x: rint(x * 1e8).cast("bigint")))


def scale(vector: Column, factor: Column | float) -> Column:
    return transform(vector, lambda x: x * factor)


def add(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def multiply(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _with_norm(vector: Column, finish_fn: Callable[[Column], Column]) -> Column:
    """Compute the L2 norm once and apply ``finish_fn``. A plain column would be re-evaluated on every use."""
    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x * x, lambda acc: finish_fn(sqrt(acc))
    )
