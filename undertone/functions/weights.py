"""Term weighting schemes based on term frequency, document frequency and corpus size."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, log

Formula = Callable[[Column, Column, Column], Column]
Weighting = str | Formula


def idf(df: Column, n: Column) -> Column:
    """Return the unsmoothed inverse document frequency, which is 0 for a term in every document."""
    return log(n / df)


WEIGHTING_FORMULAS: dict[str, Formula] = {
    "tf": lambda tf, df, n: tf,
    "tfidf": lambda tf, df, n: tf * idf(df, n),
    "sublinear": lambda tf, df, n: (1 + log(tf)) * idf(df, n),
    "idf": lambda tf, df, n: idf(df, n),
}


def weight(weighting: Weighting, corpus_size: int | Column) -> Column:
    """Compute the term weight from the ``tf`` and ``df`` columns using a built-in scheme or a custom formula."""
    if isinstance(weighting, str) and weighting not in WEIGHTING_FORMULAS:
        raise ValueError(
            f"unknown weighting {weighting!r}: pass a formula or one of {sorted(WEIGHTING_FORMULAS)}"
        )
    formula = WEIGHTING_FORMULAS[weighting] if isinstance(weighting, str) else weighting
    return formula(col("tf"), col("df"), lit(corpus_size).cast("bigint")).cast("double")


def weighting_name(weighting: Weighting) -> str:
    """Return the weighting name stored with a saved model. Custom formulas themselves cannot be saved."""
    return weighting if isinstance(weighting, str) else "custom"
