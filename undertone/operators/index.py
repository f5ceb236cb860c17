"""Build, load and query the persisted inverted index of per-document term frequencies."""

from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from undertone.functions.weights import Weighting, weight
from undertone.limits import BROADCAST_BYTES, ROW_BYTES, estimate_row_bytes
from undertone.linalg.svd import MatrixShape
from undertone.operators.analysis import Analyzer, total_count
from undertone.operators.joins import skew_join
from undertone.operators.ranking import assign_dense_ids, number_rows
from undertone.sources.store import Store, Version
from undertone.sources.tables import repartition_by_size

# Number of hash buckets for term lookups. It bounds the size of the scan filter for any set of terms.
TERM_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Index:
    """One saved version of an index.

    The ``entries`` table has one row per posting, plus one null-term row per document so that
    documents without terms are also recorded. Each file covers a subset of documents and is sorted by term.
    As a result, building the index shuffles no postings, posting lists stay distributed, and an update finds a
    document's existing entries in a single file.
    """

    saved: Version

    @cached_property
    def analyzer(self) -> Analyzer:
        return Analyzer(**self.saved.properties["analyzer"])

    @cached_property
    def corpus_size(self) -> int:
        """The saved count of all documents, with or without terms. Falls back to counting those with postings."""
        size = self.saved.properties.get("corpus_size")
        return (
            self.postings.select("doc_id").distinct().count() if size is None else size
        )

    @property
    def occurrences(self) -> int:
        """The total number of term occurrences in the corpus."""
        return self.saved.properties["occurrences"]

    @property
    def fingerprint(self) -> str:
        """A checksum of the ids and texts that were indexed."""
        return self.saved.properties["fingerprint"]

    @property
    def shape(self) -> MatrixShape:
        return MatrixShape(**self.saved.properties["shape"])

    @cached_property
    def postings(self) -> DataFrame:
        """``(term, doc_id, tf, length)``, where ``length`` is the number of term occurrences in the document."""
        return extract_postings(self.saved.read("entries"))

    @cached_property
    def documents(self) -> DataFrame:
        """``(doc_id, length, checksum)`` for every document in the corpus."""
        return (
            self.saved.read("entries")
            .filter(col("term").isNull())
            .select("doc_id", "length", "checksum")
        )

    @cached_property
    def terms(self) -> DataFrame:
        """``(term, df, occurrences)`` for every term in the index."""
        return self.saved.read("terms")

    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for each ``term`` in ``terms``, and for the few other terms in the same hash buckets.

        Reads a bucket-sorted copy of the postings, which is saved with this version on first use. Regardless of the
        number of terms, the scan skips the row groups of all other buckets. A frequent term spans several files.
        """
        bucket = pmod(xxhash64("term"), lit(TERM_BUCKETS)).cast("int").alias("bucket")

        def write_bucketed_postings(store: Store) -> Version:
            order = ["bucket", "term", "doc_id"]
            sorted_postings = (
                self.postings.select(bucket, "*")
                .repartitionByRange(*order)
                .sortWithinPartitions(*order)
            )
            return store.write({"postings": sorted_postings})

        postings = self.saved.derived("by-term", write_bucketed_postings).read(
            "postings"
        )
        bucket_ids = ", ".join(
            str(bucket_id) for (bucket_id,) in terms.select(bucket).distinct().collect()
        )
        return postings.filter(
            f"bucket IN ({bucket_ids})" if bucket_ids else "false"
        ).drop("bucket")

    def weights(self, weighting: Weighting = "tfidf") -> DataFrame:
        """Return the postings with ``df`` and ``weight``: the term-document matrix in coordinate (COO) format."""
        return self.weigh(weight=weighting)

    def weigh(self, **weightings: Weighting) -> DataFrame:
        """Return the postings with ``df`` and one column per named weighting."""
        columns = {
            name: weight(weighting, self.corpus_size)
            for name, weighting in weightings.items()
        }
        return self.join_terms(self.terms.select("term", "df")).withColumns(columns)

    def join_terms(self, terms: DataFrame) -> DataFrame:
        """Join the postings to a table of ``term``, ``df`` and other numeric columns, with one row per term.

        A small vocabulary is broadcast in full. Otherwise, a term is broadcast if its share of the postings
        is at least its share of the broadcast limit. Those terms always fit within the limit and cover most
        postings, so only the postings of rare terms are shuffled.
        """
        shape = self.shape
        broadcast_limit = BROADCAST_BYTES.of(self.saved.spark)
        if shape.terms * ROW_BYTES + shape.term_bytes <= broadcast_limit:
            return self.postings.join(broadcast(terms), "term")
        is_common = (
            col("df") / shape.entries >= estimate_row_bytes(terms) / broadcast_limit
        )
        common_terms = broadcast(terms.filter(is_common))
        rare_terms = terms.filter(~is_common)
        key_counts = rare_terms.select("term", col("df").alias("count"))
        rare_df = skew_join(
            self.postings.join(common_terms, "term", "left_anti"),
            rare_terms,
            "term",
            load=key_counts,
        )
        return self.postings.join(common_terms, "term").unionByName(rare_df)


def build_index(
    corpus: DataFrame, analyzer: Analyzer, path: str, text_col: str = "text"
) -> Index:
    """Index a corpus with a unique ``doc_id``, or reuse a complete index of it at ``path``.

    An index is reused only if its analyzer settings and its checksum of all ids and texts match.
    """
    store = Store(corpus.sparkSession, path)
    latest_version = store.latest()
    if latest_version and latest_version.properties.get("kind") == "index":
        index = Index(latest_version)
        if index.analyzer == analyzer and index.fingerprint == corpus_fingerprint(
            corpus, text_col
        ):
            return index
    entries = build_index_entries(
        repartition_by_size(corpus, "doc_id"), analyzer, text_col
    )
    return publish_index(store, _write_draft_index(store, entries), analyzer)


def import_posting_lists(
    lists_df: DataFrame, analyzer: Analyzer, path: str, corpus_size: int | None = None
) -> Index:
    """Save an index from an external table of terms and their ``(document id, count)`` posting lists.

    Posting lists omit documents without terms, so these are only counted if ``corpus_size`` is given.
    ``analyzer`` should match the rules that produced the terms, because it is also applied to queries.
    """
    store = Store(lists_df.sparkSession, path)
    postings = lists_df.toDF("term", "list").select(
        "term", inline("list").alias("doc_id", "tf")
    )
    postings = postings.select(
        "term", col("doc_id").cast("bigint"), col("tf").cast("bigint")
    )
    counts = sort_array(collect_list(struct("term", "tf")))
    documents = postings.groupBy("doc_id").agg(
        xxhash64("doc_id", counts).alias("checksum"), counts.alias("counts")
    )
    return publish_index(
        store,
        _write_draft_index(store, _explode_to_entries(documents)),
        analyzer,
        corpus_size=corpus_size,
    )


def load_index(spark: SparkSession, path: str) -> Index:
    """Load a saved index. Raises ``IncompleteError`` if no complete index exists."""
    return Index(Store(spark, path).load("index"))


def corpus_fingerprint(corpus: DataFrame, *columns: Column | str) -> str:
    """Compute a checksum of ``doc_id`` and the given columns that is independent of row order."""
    checksum = xxhash64(col("doc_id").cast("bigint"), *columns)
    return _format_fingerprint(*corpus.agg(count("*"), bit_xor(checksum)).first())


def build_index_entries(
    corpus: DataFrame, analyzer: Analyzer, text_col: str
) -> DataFrame:
    """Build the rows of the ``entries`` table for the given documents."""
    doc_id = col("doc_id").cast("bigint")
    checksum = xxhash64(doc_id, text_col).alias("checksum")
    return _explode_to_entries(
        corpus.select(doc_id, checksum, analyzer.counts(text_col).alias("counts"))
    )


def extract_postings(entries: DataFrame) -> DataFrame:
    return entries.filter(col("term").isNotNull()).select(
        "term", "doc_id", "tf", "length"
    )


def aggregate_term_totals(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(
        count("*").alias("df"), F.sum("tf").alias("occurrences")
    )


def publish_index(
    store: Store, draft: Version, analyzer: Analyzer, **overrides: Any
) -> Index:
    """Compute a draft index's statistics from its files and publish it as the store's latest version."""
    index = Index(draft)
    totals = index.documents.unionByName(index.terms, allowMissingColumns=True).agg(
        count("doc_id"),
        bit_xor("checksum"),
        F.sum("occurrences"),
        count("term"),
        count_if(col("length") > 0),
        F.sum("df"),
        F.sum(octet_length("term")),
    )
    size, checksum, occurrences, *shape = (total or 0 for total in totals.first())
    stats = {
        "corpus_size": size,
        "fingerprint": _format_fingerprint(size, checksum),
        "occurrences": occurrences,
        "shape": asdict(MatrixShape(*shape)),
    }
    return Index(
        store.publish(
            draft, kind="index", analyzer=analyzer.settings(), **stats | overrides
        )
    )


def compute_updated_totals(
    index: Index, doc_changes: DataFrame, term_changes: DataFrame
) -> dict[str, Any]:
    """Incrementally update the statistics computed by ``publish_index``, reading only the changed rows.

    ``doc_changes`` has a ``sign`` of 1 for each added row and -1 for each removed row. ``term_changes`` has the
    previous ``df`` of each affected term, and its ``more_df`` and ``more_occurrences`` deltas.
    """
    vocab_delta = signum(col("df") + col("more_df")).cast("bigint") - signum("df").cast(
        "bigint"
    )
    deltas = (
        doc_changes.drop("term")
        .unionByName(term_changes, allowMissingColumns=True)
        .agg(
            F.sum("sign"),
            bit_xor("checksum"),
            F.sum("more_occurrences"),
            F.sum(vocab_delta),
            F.sum(when(col("length") > 0, col("sign"))),
            F.sum("more_df"),
            F.sum(vocab_delta * octet_length("term")),
        )
    )
    size_delta, checksum_delta, occurrences_delta, *shape_deltas = (
        delta or 0 for delta in deltas.first()
    )
    previous_size, previous_checksum = map(int, index.fingerprint.split(":"))
    return {
        "corpus_size": index.corpus_size + size_delta,
        "fingerprint": _format_fingerprint(
            previous_size + size_delta, previous_checksum ^ checksum_delta
        ),
        "occurrences": index.occurrences + occurrences_delta,
        "shape": {
            name: total + delta
            for (name, total), delta in zip(asdict(index.shape).items(), shape_deltas)
        },
    }


def index_totals(index: Index) -> DataFrame:
    """Return one row counting the documents, indexed documents, terms, postings and occurrences in the index files."""
    documents = index.documents.filter("length > 0").select("doc_id")
    return documents.unionByName(index.terms, allowMissingColumns=True).agg(
        lit(index.corpus_size).cast("bigint").alias("documents"),
        count("doc_id").alias("indexed_documents"),
        count("df").alias("terms"),
        coalesce(F.sum("df"), lit(0)).alias("postings"),
        coalesce(F.sum("occurrences"), lit(0)).alias("occurrences"),
    )


def vocabulary(index: Index) -> DataFrame:
    """Return ``(term, df, term_id)``, with 0-based ids assigned in code point order."""
    return assign_dense_ids(index.terms.select("term", "df"), ["term"], "term_id")


def posting_lists(index: Index, block_size: int = 1000) -> DataFrame:
    """Return each term's ``(doc_id, tf)`` list, sorted by id and split into rows of at most ``block_size`` entries."""
    numbered = number_rows(
        index.postings.drop("length"), ["doc_id"], ["term"], "place", first=0
    )
    block_no = expr(f"place div {block_size}").cast("int").alias("block_no")
    entries = sort_array(collect_list(struct("doc_id", "tf"))).alias("postings")
    blocks = numbered.groupBy("term", block_no).agg(entries)
    terms = index.terms.select("term", "df")
    key_counts = terms.select("term", (col("df") / block_size).alias("count"))
    return skew_join(blocks, terms, "term", load=key_counts).select(
        "term", "block_no", "df", "postings"
    )


def term_document_matrix(index: Index, **weightings: Weighting) -> DataFrame:
    """Return the matrix with dense ``term_id`` and ``column_id``, for tools that address entries by position."""
    column_ids = assign_dense_ids(
        index.documents.select("doc_id"), ["doc_id"], "column_id"
    )
    weights = [
        weight(weighting, index.corpus_size).alias(name)
        for name, weighting in weightings.items()
    ]
    entries = index.join_terms(vocabulary(index)).join(column_ids, "doc_id")
    return entries.select("term_id", "column_id", "doc_id", *weights)


def _explode_to_entries(documents: DataFrame) -> DataFrame:
    """Explode ``(doc_id, checksum, counts)`` into one row per posting, plus one null-term row per document."""
    with_length = documents.withColumn("length", total_count(col("counts")))
    entries = with_length.select(
        "doc_id", "length", "checksum", inline(array_append("counts", lit(None)))
    )
    checksum = when(col("term").isNull(), col("checksum")).alias("checksum")
    return entries.select(
        "term", "doc_id", "tf", "length", checksum
    ).sortWithinPartitions("term")


def _write_draft_index(store: Store, entries: DataFrame) -> Version:
    draft = store.write({"entries": entries})
    return store.write({"terms": aggregate_term_totals(Index(draft).postings)}, draft)


def _format_fingerprint(doc_count: int, checksum: int | None) -> str:
    return f"{doc_count}:{checksum or 0}"
