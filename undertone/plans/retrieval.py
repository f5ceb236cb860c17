"""Retrieval jobs for the test queries and the search request log."""

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.text import NOT_UNICODE_WORD
from undertone.operators import hybrid, lexical, neighbours, requests, thesaurus
from undertone.operators import search as latent
from undertone.operators.analysis import Analyzer
from undertone.operators.index import build_index
from undertone.operators.model import load_or_fit_model
from undertone.plans.dataset import Dataset


def search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five articles for each test query by latent similarity, with their titles."""
    data = Dataset(spark, folder)
    hits = latent.attach(latent.search(data.model, data.queries), data.titles)
    return hits.select("query_id", "rank", "doc_id", "title", "score")


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every article against every test query by cosine similarity in the latent space."""
    data = Dataset(spark, folder)
    return latent.score_all(data.model, data.queries)


def search_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count of articles scoring at least 0.5 and the top hit for each test query and journal."""
    data = Dataset(spark, folder)
    return latent.facet_counts(
        data.model,
        data.queries,
        data.table("articles").select("doc_id", "journal_id"),
        0.5,
    )


def feedback_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five articles for each test query after pseudo-relevance feedback."""
    data = Dataset(spark, folder)
    return latent.feedback_search(data.model, data.queries)


def explain_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-term score contributions for each test query's top five hits."""
    data = Dataset(spark, folder)
    return latent.explain_hits(data.model, data.index, data.queries).withColumnRenamed(
        "in_document", "in_article"
    )


def related_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten query expansion candidates for each in-vocabulary term in the test queries."""
    data = Dataset(spark, folder)
    return thesaurus.related_terms(data.model, data.queries)


def search_multilingual(spark: SparkSession, folder: str) -> DataFrame:
    """Search the long documents for passages, keeping Unicode letters and skipping stemming and stop word removal."""
    data = Dataset(spark, folder)
    analyzer = Analyzer(stop_words=(), stemming=False, deleted=NOT_UNICODE_WORD)
    index = build_index(
        data.table("documents"), analyzer, data.path("multilingual-index")
    )
    model = load_or_fit_model(index, 10, data.path("multilingual-model"))
    hits = latent.search(
        model,
        data.table("benchmark").withColumnRenamed("text", "query_text"),
        key="item_id",
    )
    hits = latent.attach(hits, data.table("documents").select("doc_id", "lang"))
    return hits.select("item_id", "rank", "doc_id", "lang", "score")


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five articles for each test query by cosine similarity in the full term space."""
    data = Dataset(spark, folder)
    return lexical.keyword_search(data.index, data.queries)


def bm25_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five articles for each test query by BM25 score."""
    data = Dataset(spark, folder)
    return lexical.bm25_search(data.index, data.queries)


def boolean_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return all articles that contain every term of a test query."""
    data = Dataset(spark, folder)
    return lexical.boolean_search(data.index, data.queries)


def hybrid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five articles for each test query, weighting latent and keyword scores equally."""
    data = Dataset(spark, folder)
    return hybrid.hybrid_search(data.model, data.index, data.queries)


def learned_reranker(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank each test query's top 100 latent hits with a model trained on other queries."""
    data = Dataset(spark, folder)
    return hybrid.rerank(data.model, data.index, data.queries, data.truth)


def query_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of each in-vocabulary term in each search request."""
    data = Dataset(spark, folder)
    distinct_requests = requests.distinct_requests(data.table("search_requests"))
    return lexical.query_term_counts(data.index, distinct_requests, "request_id").drop(
        "df"
    )


def unknown_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-vocabulary search terms with suggested spelling corrections."""
    data = Dataset(spark, folder)
    return requests.unknown_terms(data.index, data.table("search_requests"))


def fold_in(spark: SparkSession, folder: str) -> DataFrame:
    """Project each search request into the latent space."""
    data = Dataset(spark, folder)
    return requests.request_vectors(data.model, data.table("search_requests"))


def search_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run all logged search requests against the saved model, fitting it first only if it is missing."""
    data = Dataset(spark, folder)
    hits = requests.answer_requests(
        data.saved_model, data.table("search_requests"), data.titles
    )
    return hits.select("request_id", "rank", "doc_id", "title", "score")


def approximate_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run approximate nearest neighbour search for each logged request, scoring only a small subset of articles."""
    data = Dataset(spark, folder)
    return requests.answer_requests(
        data.model, data.table("search_requests"), approximate=True
    )


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return five similar articles for each article, for "more like this" links."""
    return neighbours.related_documents(Dataset(spark, folder).model)
