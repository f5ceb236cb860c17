"""Jobs that evaluate the ranking quality of this library's models and of external search engines."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import evaluation, experiments, profiles, runs
from undertone.operators.model import load_or_fit_model
from undertone.operators.search import DEFAULT_HITS, attach
from undertone.plans.dataset import RANK, TEXT, Dataset


def judgment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the relevance judgments against the queries and articles before running an evaluation."""
    dataset = Dataset(spark, folder)
    return profiles.audit_judgments(
        dataset.index, dataset.queries, dataset.table("judgments")
    )


def judged_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each judged query's top R latent hits with relevance labels, where R is its relevant article count."""
    dataset = Dataset(spark, folder)
    return evaluation.build_judged_run(dataset.model, dataset.truth)


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP and NDCG for the article model over all judged queries."""
    dataset = Dataset(spark, folder)
    return evaluation.evaluate_model(dataset.model, dataset.truth)


def select_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Select a rank from 50 to 200 by cross-validation and report its performance on held-out queries."""
    dataset = Dataset(spark, folder)
    model = load_or_fit_model(dataset.index, 200, dataset.path("tfidf-model-200"))
    return experiments.select_rank(model, dataset.truth, ranks=(50, 100, 150, 200))


def compare_weightings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ranking quality of a rank-100 model across four term weighting schemes."""
    dataset = Dataset(spark, folder)
    results = experiments.rank_sweep(
        dataset.index, dataset.truth, [RANK], ["tf", "tfidf", "sublinear", "idf"]
    )
    return results.select("weighting", "mean_ap", "ndcg_10")


def compare_analyzers(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how stemming and stop word removal each affect vocabulary size and ranking quality."""
    dataset = Dataset(spark, folder)
    results = experiments.compare_analyzers(
        dataset.table("articles"), TEXT, dataset.analyzer, dataset.truth, RANK
    )
    return results.select("stemming", "stop_list", "terms", "mean_ap", "ndcg_10")


def latent_versus_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Compare latent search with keyword search for each query."""
    dataset = Dataset(spark, folder)
    return experiments.latent_versus_keyword(
        dataset.model, dataset.index, dataset.truth
    )


def attach_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the external engines' hits with each article's journal and title, or null for unknown IDs."""
    dataset = Dataset(spark, folder)
    return attach(
        dataset.table("run_hits"),
        dataset.table("articles").select("doc_id", "journal_id", "title"),
    )


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return each engine's top five hits per query, with article titles and descriptions."""
    dataset = Dataset(spark, folder)
    ranked = runs.rank_runs(dataset.table("run_hits"), DEFAULT_HITS)
    top_hits = ranked.select("run_name", "query_id", "rank", "doc_id", "score")
    return attach(top_hits, dataset.table("articles").select("doc_id", "title", TEXT))


def mean_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each engine's mean average precision."""
    dataset = Dataset(spark, folder)
    return runs.mean_average_precision(dataset.table("run_hits"), dataset.truth)


def ndcg_at(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each engine's NDCG at cutoffs 5, 10, 20 and 40."""
    dataset = Dataset(spark, folder)
    return runs.ndcg_at(dataset.table("run_hits"), dataset.truth)


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each engine's 11-point interpolated precision-recall curve over its full result lists."""
    dataset = Dataset(spark, folder)
    hits = dataset.table("run_hits")
    return evaluation.precision_recall_curve(
        dataset.truth.mark(runs.rank_runs(hits)), dataset.truth, runs.run_names(hits)
    )


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ranking quality of each pair of engines with a paired t-test."""
    dataset = Dataset(spark, folder)
    return runs.compare_runs(dataset.table("run_hits"), dataset.truth)


def judgment_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles in any engine's top 40 for a query that have not yet been judged relevant."""
    dataset = Dataset(spark, folder)
    return runs.build_judgment_pool(
        dataset.table("run_hits"),
        dataset.queries,
        dataset.table("judgments"),
        dataset.titles,
    )
