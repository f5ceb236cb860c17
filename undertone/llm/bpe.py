"""Byte-pair encoding and decoding of a text column, without a shuffle.

Greedy longest matching proposes the tokens of each word, a vectorised check verifies every adjacent pair, and only
words that fail fall back to exact merging; see ``merges``. Token ids are stored as one binary value per row, four
little-endian bytes per id. Use ``ids_to_array`` to convert them to integers.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    octet_length,
    regexp_extract_all,
    substring,
    transform,
)

from undertone.llm.batches import with_computed_columns
from undertone.llm.columns import named, text_or_empty
from undertone.llm.tokenizer import ID_TYPE, Tokenizer

ID_BYTES = ID_TYPE.itemsize


def encode(documents: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Replace ``text`` with token ``ids``, without truncating or deduplicating. Null or empty text yields no ids."""
    return with_computed_columns(
        documents,
        text_or_empty(text),
        lambda texts: [tokenizer.encode(texts)],
        "ids binary",
        consumed=text,
    )


def decode(df: DataFrame, tokenizer: Tokenizer, ids: str = "ids") -> DataFrame:
    """Replace ``ids`` with the decoded ``text``.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    id_lists = coalesce(named(ids), lit(b""))
    return with_computed_columns(
        df,
        id_lists,
        lambda batch: [tokenizer.decode(batch)],
        "text string",
        consumed=ids,
    )


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, replacing ``text`` with ``ids`` and their ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> list:
        id_lists = tokenizer.encode(texts)
        return [id_lists, tokenizer.decode(id_lists)]

    return with_computed_columns(
        documents,
        text_or_empty(text),
        encode_and_decode,
        "ids binary, decoded string",
        text,
    )


def id_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def id_to_bytes(token_id: int) -> Column:
    """Return a token id as a little-endian binary literal."""
    return lit(token_id.to_bytes(ID_BYTES, "little"))


def ids_to_array(ids: Column | str) -> Column:
    """Convert binary-encoded token ids to ``array<bigint>``."""

    def parse_hex_id(hex_digits: Column) -> Column:
        big_endian_bytes = [
            substring(hex_digits, 2 * i + 1, 2) for i in reversed(range(ID_BYTES))
        ]
        return conv(concat(*big_endian_bytes), 16, 10).cast("bigint")

    return transform(
        regexp_extract_all(F.hex(ids), lit("." * 2 * ID_BYTES), 0), parse_hex_id
    )
