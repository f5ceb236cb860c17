"""Jobs that build, weight and profile the inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, log, size

from undertone.functions.weights import idf
from undertone.operators import index, profiles, thesaurus
from undertone.operators.ranking import assign_dense_ids
from undertone.plans.dataset import TEXT, Dataset


def assign_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign dense IDs to the articles, ordered by title with nulls last."""
    return assign_dense_ids(
        Dataset(spark, folder).titles, [asc_nulls_last("title"), "doc_id"], "dense_id"
    )


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the term frequencies of each long document."""
    data = Dataset(spark, folder)
    return data.analyzer.term_counts(
        data.texts("documents"), "text", ["doc_id"]
    ).select("term", "doc_id", "tf")


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's document frequency and IDF over the long documents."""
    corpus_size = Dataset(spark, folder).table("documents").count()
    totals = index.aggregate_term_totals(term_frequencies(spark, folder))
    return totals.select("term", "df", idf(col("df"), lit(corpus_size)).alias("idf"))


def document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all long documents (the corpus size used for IDF) and those with at least one index term."""
    data = Dataset(spark, folder)
    terms_per_doc = data.texts("documents").select(
        size(data.analyzer.counts("text")).alias("terms")
    )
    return terms_per_doc.agg(
        count("*").alias("documents"),
        count_if(col("terms") > 0).alias("indexed_documents"),
    )


def save_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the article index if needed, then read the postings back from storage."""
    return Dataset(spark, folder).index.weigh().select("term", "doc_id", "tf", "df")


def load_index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the article index and report its corpus size and totals using only the saved files."""
    return index.index_totals(Dataset(spark, folder).saved_index)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's posting list in blocks of 1,000 articles."""
    return index.posting_lists(Dataset(spark, folder).index)


def import_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a second index using only the articles' nested posting lists, and report its totals.

    Posting lists omit articles with no terms, so the corpus size is the number of indexed articles.
    """
    data = Dataset(spark, folder)
    lists = index.posting_lists(data.saved_index).select("term", "postings")
    return index.index_totals(
        index.import_posting_lists(
            lists, data.saved_index.analyzer, data.path("imported-index")
        )
    )


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles' distinct terms with dense IDs."""
    return index.vocabulary(Dataset(spark, folder).index).drop("df")


def tf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each posting by its raw term frequency."""
    return Dataset(spark, folder).index.weights("tf").select("term", "doc_id", "weight")


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each posting by TF-IDF: tf * ln(N/df)."""
    return (
        Dataset(spark, folder)
        .index.weights("tfidf")
        .select("term", "doc_id", "tf", "df", "weight")
    )


def custom_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each posting with two custom TF-IDF variants: sublinear TF and smoothed IDF."""
    weights = Dataset(spark, folder).index.weigh(
        sublinear=lambda tf, df, n: (1 + log(tf)) * log(n / df),
        smoothed=lambda tf, df, n: tf * (1 + log((n + 1) / (df + 1))),
    )
    return weights.select("term", "doc_id", "sublinear", "smoothed")


def term_document_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse term-document matrix of TF and TF-IDF weights, with dense row and column IDs."""
    return index.term_document_matrix(
        Dataset(spark, folder).index, tf_weight="tf", tfidf_weight="tfidf"
    )


def index_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact index size and sparsity statistics per journal."""
    data = Dataset(spark, folder)
    return profiles.index_statistics(data.texts(), data.analyzer, TEXT, by="journal_id")


def estimate_index_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate vocabulary sizes and article lengths per journal and overall, without building an index."""
    data = Dataset(spark, folder)
    return profiles.estimate_index_size(
        data.texts(), data.analyzer, TEXT, by="journal_id"
    )


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate stop words: terms that occur in at least 10% of the articles."""
    data = Dataset(spark, folder)
    return profiles.stop_word_candidates(data.index, data.texts(), TEXT)


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's top five terms by TF-IDF weight."""
    return profiles.document_keywords(Dataset(spark, folder).index)


def similar_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of co-occurring terms whose cosine similarity across articles is at least 0.5."""
    return thesaurus.similar_term_pairs(Dataset(spark, folder).index)
