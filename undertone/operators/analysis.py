"""Text analysis that converts both documents and queries into index terms."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, inline, lit, posexplode

from undertone.functions.text import (
    NOT_ASCII_WORD,
    count_terms,
    normalize,
    split_on_separators,
    stem_all,
    remove_words,
)

# The stop word list is serialized with every task and saved with every index, so it must stay small.
MOST_STOP_WORDS = 50_000


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words. Requires an active Spark session."""
    return StopWordsRemover.loadDefaultStopWords("english")


@dataclass(frozen=True)
class Analyzer:
    """Strip unwanted characters, lower-case, tokenize on whitespace, stem, and remove stop words.

    Stop words default to English; pass a custom or empty list to override. They are matched after stemming, so a
    word whose stem is not listed ("was" stems to "wa") is kept. ``deleted`` is a Java regex. Indexes and models
    persist these settings and apply them to all subsequent text.
    """

    stop_words: Collection[str] = field(default_factory=english_stop_words)
    stemming: bool = True
    deleted: str = NOT_ASCII_WORD

    def __post_init__(self) -> None:
        object.__setattr__(self, "stop_words", tuple(sorted(set(self.stop_words))))

    def settings(self) -> dict[str, Any]:
        return {
            "stop_words": list(self.stop_words),
            "stemming": self.stemming,
            "deleted": self.deleted,
        }

    def tokens(self, text: str) -> Column:
        """Return the normalized tokens of a text column, before stemming and stop word removal."""
        return split_on_separators(normalize(col(text), self.deleted))

    def stems(self, text: str) -> Column:
        return stem_all(self.tokens(text)) if self.stemming else self.tokens(text)

    def terms(self, text: str) -> Column:
        """Return the index terms of a text column, preserving order and duplicates. Null text has no terms."""
        return remove_words(self.stems(text), self.stop_words)

    def counts(self, text: str) -> Column:
        """Return a ``(term, tf)`` entry for each distinct term in a text column."""
        return count_terms(
            normalize(col(text), self.deleted), self.stemming, self.stop_words
        )

    def analyze(self, texts: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and a ``terms`` array column."""
        return texts.select(*keep, self.terms(text).alias("terms"))

    def occurrences(
        self, texts: DataFrame, text: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return one row per term occurrence, with the ``keep`` columns, a zero-based ``term_no`` and ``term``."""
        return texts.select(
            *keep, posexplode(self.terms(text)).alias("term_no", "term")
        )

    def term_counts(
        self, texts: DataFrame, text: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns, ``term`` and ``tf`` for each distinct term in each input row."""
        return texts.select(*keep, inline(self.counts(text)))


def total_count(counts: Column) -> Column:
    """Sum the term frequencies returned by ``Analyzer.counts``."""
    return aggregate(counts["tf"], lit(0).cast("bigint"), lambda total, tf: total + tf)


def read_stop_words(words: DataFrame) -> list[str]:
    """Collect non-null stop words from a single-column DataFrame, raising if it exceeds ``MOST_STOP_WORDS`` rows."""
    rows = words.take(MOST_STOP_WORDS + 1)
    if len(rows) > MOST_STOP_WORDS:
        raise ValueError(f"a stop list may have at most {MOST_STOP_WORDS} words")
    return [word for (word,) in rows if word is not None]
