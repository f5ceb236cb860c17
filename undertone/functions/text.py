"""Column expressions for tokenisation, stemming and term counting.

None of these requires a shuffle. Stemming and counting run on slices of Arrow batches and process each
distinct token once per slice.
"""

import string
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

from undertone.functions.stemming import stem

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r" \t\n\x0B\f\r"

# Characters that normalisation keeps, apart from non-ASCII letters: ASCII letters and digits, "_", "^", "-" and
# whitespace. They are listed individually because Java matches such a class several times faster than ranges.
ALLOWED_CHARS = rf"{string.ascii_letters}{string.digits}_^\-{WHITE_SPACE}"
NOT_ASCII_WORD = f"[^{ALLOWED_CHARS}]"
NOT_UNICODE_WORD = rf"(?![{ALLOWED_CHARS}])\P{{L}}"

STEM_CACHE_SIZE = 1 << 18

# Target slice size. Batches are sliced because text processing uses about 15x the input size in memory.
SLICE_BYTES = 2 << 20


def normalize(text: Column, remove_pattern: str = NOT_ASCII_WORD) -> Column:
    """Remove characters matching ``remove_pattern``, without inserting a separator, and lowercase the result."""
    return lower(regexp_replace(text, remove_pattern, ""))


def split_on_separators(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split on separator characters and drop empty tokens. Null input returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{separators}]+"), "")


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \t\n\x0b\f\r"))


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def keep_words(tokens: Column, words: Collection[str]) -> Column:
    return F.filter(tokens, lambda token: token.isin(*words))


def remove_words(tokens: Column, words: Collection[str]) -> Column:
    return F.filter(tokens, lambda token: ~token.isin(*words)) if words else tokens


def stem_all(tokens: Column) -> Column:
    """Stem each token, preserving order."""

    @arrow_udf("array<string>")
    def stems(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stemmer = lru_cache(STEM_CACHE_SIZE)(stem)
        for token_lists in _iter_slices(batches, _estimate_list_bytes):
            vocabulary, codes = _dictionary_encode(token_lists, stemmer)
            yield _to_list_array(
                vocabulary.take(codes), pc.list_value_length(token_lists).to_numpy()
            )

    return stems(tokens)


def count_terms(
    normalized_text: Column, stemming: bool, stop_words: Collection[str]
) -> Column:
    """Return a ``(term, tf)`` entry for each distinct token or stem in normalised text, excluding stop words.

    Counting within each row avoids shuffling every occurrence, as a ``groupBy`` would.
    """

    @arrow_udf("array<struct<term: string, tf: bigint>>")
    def term_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stemmer = lru_cache(STEM_CACHE_SIZE)(stem) if stemming else None
        for texts in _iter_slices(batches, pc.binary_length):
            token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
            vocabulary, codes = _dictionary_encode(token_lists, stemmer)
            is_stop_word = pc.is_in(
                vocabulary, pa.array(["", *stop_words], vocabulary.type)
            ).to_numpy(zero_copy_only=False)
            row_term_keys = pc.list_parent_indices(token_lists).to_numpy() << 32 | codes
            row_term_keys, counts = np.unique(
                row_term_keys[~is_stop_word[codes]], return_counts=True
            )
            entries = pa.StructArray.from_arrays(
                [vocabulary.take(row_term_keys & 0xFFFFFFFF), counts], ["term", "tf"]
            )
            yield _to_list_array(
                entries, np.bincount(row_term_keys >> 32, minlength=len(token_lists))
            )

    return term_counts(normalized_text)


def _iter_slices(
    batches: Iterator[pa.Array], size_fn: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Yield consecutive slices of each batch, each exceeding ``SLICE_BYTES`` by at most one row."""
    for batch in batches:
        sizes = size_fn(batch).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff((sizes.cumsum() - sizes) // SLICE_BYTES)) + 1
        ).tolist()
        for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
            yield batch[start:stop]


def _estimate_list_bytes(lists: pa.ListArray) -> pa.Array:
    """Estimate the size of each token list in bytes."""
    return pc.multiply(
        pc.list_value_length(lists), lists.values.nbytes // max(1, len(lists.values))
    )


def _dictionary_encode(
    lists: pa.ListArray, stemmer: Callable[[str], str] | None
) -> tuple[pa.Array, np.ndarray]:
    """Return a slice's vocabulary, optionally stemmed, and each token's index into it."""
    tokens = lists.flatten().dictionary_encode()
    codes = tokens.indices.to_numpy()
    if stemmer is None:
        return tokens.dictionary, codes
    stems = pa.array(
        map(stemmer, tokens.dictionary.to_pylist()), tokens.dictionary.type
    ).dictionary_encode()
    return stems.dictionary, stems.indices.to_numpy()[codes]


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
