"""Exact and near-duplicate line removal with a deletion-neighbourhood join, using only Spark SQL functions.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each (Bocek et al. 2007).
Each line's deletion variants are therefore hashed into join keys, candidate pairs are verified by edit distance,
and the earliest line is kept.

A line has one variant per character, and almost none of them match. At the default threshold of one edit,
candidates are therefore pruned coarse to fine: first half of the line is deleted, then a block, then one character.
Lines that match after deleting a character also match after deleting the enclosing span, so a span whose deletion
matches no other line can be pruned with all its variants without causing false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    octet_length,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    replace,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from undertone.llm.columns import let, named, columns_except
from undertone.sources.scratch import materialize, scratch_scope

COUNT_COLUMNS = ("n_lines", "n_removed")

# Line lengths are rounded down to a multiple of this before halving, so most lines need keys for only one length.
LENGTH_STEP = 8

# Size of the Bloom filter in 64-bit words. Nothing else is broadcast.
BLOOM_FILTER_WORDS = 1 << 20


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every line from ``text`` that is within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. The earlier line may be in the same
    document, and may itself be removed. Adds ``n_lines`` (before deduplication) and ``n_removed`` to each row.

    Blank lines are always kept. A null text stays null and has no lines. Null ids sort first, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    Lines may be any length when ``max_edits`` is 0 or 1; above that, each line costs ``O(length ** max_edits)``.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    input_columns = columns_except(documents, COUNT_COLUMNS)
    keyed_docs = documents.select(
        struct(named(doc_id).alias("id"), xxhash64(named(text)).alias("hash")).alias(
            "document"
        ),
        named(text).alias("text"),
        struct(*columns_except(documents, [text, *COUNT_COLUMNS])).alias("others"),
    )
    with scratch_scope() as persist_result:
        duplicates = persist_result(
            _line_numbers_by_document(_find_duplicates(keyed_docs, max_edits))
        )

    deduplicated = keyed_docs.join(duplicates, "document", "left").select(
        "others", *_deduplicated_text_columns()
    )
    output_columns = [
        (col("text") if name.lower() == text.lower() else col("others")[name]).alias(
            name
        )
        for name in documents.select(*input_columns).columns
    ]
    return deduplicated.select(*output_columns, *COUNT_COLUMNS)


def _find_duplicates(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (``place``) of every line to remove. A position may appear more than once."""
    lines = docs.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    occurrences = materialize(
        lines.filter(col("line").rlike(r"(?U)\S")).select(
            _line_position(),
            xxhash64("line").alias("hash"),
            _half_keys(col("line")).alias("halves"),
        )
    )
    # Including the prefix and suffix hashes in the grouping key makes hash collisions negligible.
    line_counts = occurrences.groupBy("hash", "halves").agg(
        F.min("place").alias("place"), count("*").alias("copies")
    )
    distinct = materialize(line_counts)
    duplicates = _find_exact_duplicates(occurrences, distinct)

    if max_edits == 1:
        candidates = _filter_shared_contexts(
            distinct.select("place", explode("halves").alias("context"))
        )
        blocks = _filter_shared_contexts(
            materialize(_block_deletions(_lookup_lines(docs, candidates)))
        )
        duplicates = duplicates.union(_find_near_duplicates(blocks, max_edits))
    elif max_edits > 1:
        full_lines = _lookup_lines(docs, distinct).select(
            "place", lit(0).alias("context"), col("line").alias("stretch")
        )
        duplicates = duplicates.union(_find_near_duplicates(full_lines, max_edits))
    return duplicates


def _line_position() -> Column:
    return struct("document.*", "number").alias("place")


def _find_exact_duplicates(occurrences: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the position of every occurrence of a line except the first."""
    join_keys = ["hash", col("halves")[0].alias("half")]
    first_occurrences = distinct.filter("copies > 1").select(
        *join_keys, col("place").alias("earliest")
    )
    matches = occurrences.select(*join_keys, "place").join(
        first_occurrences, ["hash", "half"]
    )
    return matches.filter("place != earliest").select("place")


def _half_keys(line: Column) -> Column:
    """Hash the line's half-length prefix and suffix; a single edit leaves at least one of them unchanged.

    The half length is based on the longer line of a pair, which is either this line or one a character longer.
    """

    def keys_for_length(max_length: Column) -> Column:
        half = (max_length / LENGTH_STEP).cast("int") * (LENGTH_STEP // 2)
        return array(
            xxhash64(lit("head"), left(line, half)),
            xxhash64(lit("tail"), right(line, half)),
        )

    length = F.length(line)
    return when(
        (length + 1) % LENGTH_STEP == 0,
        concat(keys_for_length(length), keys_for_length(length + 1)),
    ).otherwise(keys_for_length(length))


def _block_deletions(lines: DataFrame) -> DataFrame:
    """Return ``(place, context, stretch)``, where ``stretch`` is a block and ``context`` hashes the rest of its line.

    Block boundaries are based on the longer line of a pair. When a line is treated as the shorter one, one fewer
    character is deleted and its later blocks start one character earlier. Block width is the square root of the
    line length and a context is built from the hashes of the other blocks, so the work is linear in the length.
    """
    length_diff = col("lacking")
    width = col("width")
    block = col("block")
    alignments = lines.withColumn("lacking", explode(lit([0, 1]))).withColumn(
        "longer", F.length("line") + length_diff
    )
    alignments = alignments.withColumn("width", ceil(sqrt("longer")).cast("int"))

    def split_blocks(line: Column) -> Column:
        return regexp_extract_all(
            line, concat(lit("(?s).{1,"), width.cast("string"), lit("}+")), 0
        )

    def hash_blocks(blocks: Column) -> Column:
        return transform(blocks, lambda x: xxhash64(x))

    shifted = concat(repeat(lit(" "), length_diff), "line")
    hashed = alignments.withColumn("blocks", split_blocks(col("line")))
    hashed = hashed.withColumns(
        {
            "leading": hash_blocks(col("blocks")),
            "trailing": hash_blocks(split_blocks(shifted)),
        }
    )
    context_hashes = [
        F.slice("leading", 1, block),
        F.slice("trailing", block + 2, width),
    ]
    span_length = least(width, col("longer") - block * width) - length_diff
    return hashed.withColumn(
        "block", explode(sequence(lit(0), size("trailing") - 1))
    ).select(
        "place",
        xxhash64("longer", block, *context_hashes).alias("context"),
        left(coalesce(get("blocks", block), lit("")), span_length).alias("stretch"),
    )


def _filter_shared_contexts(deletions: DataFrame) -> DataFrame:
    """Keep the rows whose ``context`` occurs more than once."""
    shared_contexts = (
        deletions.groupBy("context").count().filter("count > 1").select("context")
    )
    # Materialize so that the join plans its own shuffles and Spark can split a skewed context key.
    return deletions.join(materialize(shared_contexts), "context", "left_semi")


def _find_near_duplicates(spans: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions whose ``stretch`` is within ``max_edits`` of an earlier one with the same ``context``.

    Spans that produce a variant by deleting at the same positions are interchangeable as matches, so only the
    earliest is joined against. This bounds a variant's join fan-out by its positions, however many lines share it.
    """
    variants = materialize(_deletion_variants(spans, max_edits))
    earliest = F.min(struct("place", "stretch")).alias("partner")
    representatives = materialize(
        variants.groupBy("key", "deleted").agg(earliest).drop("deleted")
    )
    candidates = variants.join(representatives, "key").filter("partner.place < place")
    return candidates.filter(
        levenshtein("stretch", "partner.stretch", max_edits) >= 0
    ).select("place")


def _deletion_variants(spans: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(place, stretch, key, deleted)`` for every way to delete up to ``max_edits`` characters.

    Deletions are applied right to left, so each set of positions is generated once. Position 0 deletes nothing.
    """
    variant, pos = col("variant"), col("at")
    variants = spans.withColumns(
        {"variant": col("stretch"), "at": F.length("stretch") + 1, "deleted": lit(0)}
    )
    for _ in range(max_edits):
        shortened = when(pos > 0, overlay(variant, lit(""), pos, lit(1))).otherwise(
            variant
        )
        variants = variants.withColumn(
            "at", explode(sequence(lit(0), greatest(pos - 1, lit(0))))
        )
        variants = variants.withColumns(
            {"variant": shortened, "deleted": xxhash64("deleted", pos)}
        )
    return variants.select(
        "place", "stretch", xxhash64("context", "variant").alias("key"), "deleted"
    )


def _line_numbers_by_document(positions: DataFrame) -> DataFrame:
    """Group positions into ``(document, numbers)``. Each set of line numbers is bounded by its document's size."""
    document = struct("place.id", "place.hash").alias("document")
    return positions.groupBy(document).agg(collect_set("place.number").alias("numbers"))


def _lookup_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``(place, line)`` per distinct position. A Bloom filter keeps most other documents out of the shuffle."""
    line_numbers = materialize(_line_numbers_by_document(positions))
    word = pmod(xxhash64("document"), lit(BLOOM_FILTER_WORDS))
    bit = expr("shiftleft(1L, pmod(hash(document), 64))")
    bloom_filter = broadcast(
        line_numbers.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    )
    candidates = docs.join(
        bloom_filter,
        (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )
    matched = candidates.join(line_numbers, "document").withColumn(
        "lines", split("text", "\n")
    )
    return matched.withColumn("number", explode("numbers")).select(
        _line_position(), get("lines", "number").alias("line")
    )


def _deduplicated_text_columns() -> list[Column]:
    """Return columns for ``text`` without the lines in ``numbers``, plus ``n_lines`` and ``n_removed``."""

    def rebuild_text(lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), size(lines) - 1), col("numbers")
        )
        return array_join(
            transform(retained_numbers, lambda number: get(lines, number)), "\n"
        )

    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    return [
        when(isnull("numbers"), col("text"))
        .otherwise(let(split("text", "\n"), rebuild_text))
        .alias("text"),
        coalesce(newline_count + 1, lit(0)).cast("bigint").alias("n_lines"),
        coalesce(array_size("numbers"), lit(0)).cast("bigint").alias("n_removed"),
    ]
