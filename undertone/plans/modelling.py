"""Jobs that fit and inspect latent models and train downstream models on their vectors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from undertone.functions.vectors import norm
from undertone.linalg.svd import APPROXIMATE_TOLERANCE
from undertone.operators import diagnostics, model, themes, topics
from undertone.operators.analysis import Analyzer
from undertone.operators.grouped_models import fit_group_models
from undertone.operators.index import build_index
from undertone.plans.dataset import RANK, TEXT, Dataset
from undertone.session import run_concurrently

NUM_TOPICS = 20


def fit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a rank-100 TF-IDF model on the articles, overwrite the saved model, and read its spectrum back."""
    data = Dataset(spark, folder)
    paths = data.path("index"), data.path("model")
    return model.fit_corpus(
        data.table("articles"), data.analyzer, RANK, *paths, "tfidf", TEXT
    ).spectrum


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved model and summarize its factors; each factor's sum of squares must equal the model rank."""
    return _summarize_factors(Dataset(spark, folder).saved_model)


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Export a standalone copy of the saved model and summarize the copy's factors as in ``load_model``."""
    data = Dataset(spark, folder)
    return _summarize_factors(
        model.save_model(data.saved_model, data.path("exported-model"))
    )


def fit_from_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save rank-200 TF and TF-IDF models using only the saved index; return both spectra."""
    data = Dataset(spark, folder)
    index = data.saved_index

    def fit(weighting: str) -> DataFrame:
        fitted = model.fit_model(
            index, 200, data.path(f"{weighting}-model-200"), weighting
        )
        return fitted.spectrum.select(
            lit(weighting).alias("weighting"), "component", "sigma"
        )

    return reduce(DataFrame.union, run_concurrently(spark, fit, ["tf", "tfidf"]))


def truncated_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 singular values of the long documents' TF-IDF matrix (no stemming or stop word removal)."""
    data = Dataset(spark, folder)
    index = build_index(
        data.table("documents"),
        Analyzer(stop_words=(), stemming=False),
        data.path("word-index"),
    )
    return model.fit_model(index, RANK, data.path("word-model")).spectrum.drop(
        "inv_sigma"
    )


def approximate_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a near-optimal model of the articles in about half the passes; return its spectrum."""
    data = Dataset(spark, folder)
    fitted = model.fit_model(
        data.index,
        RANK,
        data.path("approximate-model"),
        tolerance=APPROXIMATE_TOLERANCE,
    )
    return fitted.spectrum.drop("inv_sigma")


def term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's latent vector and its L2 norm."""
    return Dataset(spark, folder).model.term_vectors.withColumn(
        "norm", norm(col("vector"))
    )


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's latent vector and its L2 norm."""
    return Dataset(spark, folder).model.document_vectors.withColumn(
        "norm", norm(col("vector"))
    )


def spectrum_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weighted matrix's retained energy at each rank, to choose a rank without relevance judgments."""
    data = Dataset(spark, folder)
    return diagnostics.spectrum_energy(data.model, data.index)


def concept_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-weighted terms in each latent component."""
    return diagnostics.concept_terms(Dataset(spark, folder).model)


def reconstruction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each article's reconstruction error, to identify articles that search will miss."""
    data = Dataset(spark, folder)
    return diagnostics.reconstruction_error(data.model, data.index)


def journal_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a separate rank-10 model for each journal; return their spectra."""
    data = Dataset(spark, folder)
    models = fit_group_models(
        data.texts(), data.analyzer, TEXT, "journal_id", 10, data.path("journal-models")
    )
    return models.read("spectrum")


def cluster_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the articles into 20 clusters for browsing."""
    return themes.cluster_documents(Dataset(spark, folder).model, NUM_TOPICS)


def classify_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Train a subject classifier on labelled articles, save it, and classify all articles outside the training set.

    Labelled articles whose ID is divisible by 5 are ``held_out`` from training to evaluate accuracy.
    """
    data = Dataset(spark, folder)
    articles = data.table("articles")
    is_labelled = col("subject").isNotNull()
    is_training = is_labelled & (col("doc_id") % 5 != 0)
    labels = articles.filter(is_training).select(
        "doc_id", col("subject").alias("label")
    )
    classifier = themes.train_classifier(data.model, labels)
    if classifier:
        themes.save_classifier(spark, classifier, data.path("subject-classifier"))
    inference_docs = articles.filter(~is_training).select(
        "doc_id", is_labelled.alias("held_out")
    )
    return themes.classify(data.model, classifier, inference_docs).withColumnRenamed(
        "predicted", "predicted_subject"
    )


def topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a topic model with 20 interpretable topics.

    Rows with ``kind`` "topic" contain a topic's top ten ``terms`` and their ``weights``. Rows with ``kind``
    "document" contain an article's dominant topic and, in ``weights``, its topic distribution in topic order;
    both are null for an article with no terms.
    """
    data = Dataset(spark, folder)
    fitted = topics.fit_topics(data.index, NUM_TOPICS, data.path("topics"))
    top_terms = sort_array(collect_list(struct("rank", "term", "weight")))
    by_topic = topics.topic_terms(fitted).groupBy("topic")
    topic_rows = by_topic.agg(
        top_terms["term"].alias("terms"), top_terms["weight"].alias("weights")
    )
    document_rows = fitted.read("document_topics").select(
        lit("document").alias("kind"),
        array_position("vector", array_max("vector")).cast("int").alias("topic"),
        "doc_id",
        col("vector").alias("weights"),
    )
    combined = topic_rows.withColumn("kind", lit("topic")).unionByName(
        document_rows, allowMissingColumns=True
    )
    return combined.select("kind", "topic", "doc_id", "terms", "weights")


def _summarize_factors(saved_model: model.Model) -> DataFrame:
    def summarize(factor: str, vectors: DataFrame) -> DataFrame:
        return vectors.select(norm(col("vector")).alias("norm")).agg(
            lit(factor).alias("factor"),
            lit(saved_model.weighting).alias("weighting"),
            lit(saved_model.rank).alias("components"),
            count("*").alias("vectors"),
            count_if(col("norm") == 0).alias("zero_vectors"),
            coalesce(F.sum(col("norm") ** 2), lit(0.0)).alias("squares"),
        )

    return summarize("terms", saved_model.term_vectors).union(
        summarize("documents", saved_model.document_vectors)
    )
