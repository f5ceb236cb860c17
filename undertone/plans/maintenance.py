"""Jobs that apply the article change feed. Each writes its output to a separate path from its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from undertone.operators import changes, diagnostics
from undertone.operators.index import Index
from undertone.operators.model import fit_model
from undertone.operators.search import search
from undertone.plans.dataset import RANK, TEXT, Dataset


def merge_article_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Save the articles, merge the change feed into them, and return the merged corpus."""
    data = Dataset(spark, folder)
    corpus = changes.save_corpus(data.table("articles"), data.path("corpus"))
    return changes.merge_changes(
        corpus, data.table("article_changes"), data.path("merged-corpus")
    ).read("documents")


def update_index(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the saved index and return the postings with updated TF-IDF weights."""
    return (
        _build_updated_index(Dataset(spark, folder))
        .weights()
        .select("term", "doc_id", "tf", "df", "weight")
    )


def fold_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search the updated corpus without refitting the model; ``folded`` flags hits on new or updated articles."""
    data = Dataset(spark, folder)
    model = changes.fold_in_documents(
        data.model, data.table("article_changes"), TEXT, data.path("folded-model")
    )
    hits = search(model, data.queries)
    hits_with_changes = hits.join(model.saved.read("applied"), "doc_id", "left")
    return hits_with_changes.select(
        *hits.columns, col("change_id").isNotNull().alias("folded")
    )


def update_model(spark: SparkSession, folder: str) -> DataFrame:
    """Update the saved model for the changed corpus; return its spectrum and vector counts."""
    data = Dataset(spark, folder)
    model = changes.update_model(
        data.saved_model, _build_updated_index(data), data.path("updated-model")
    )
    doc_count, term_count = (
        lit(df.count()).cast("bigint")
        for df in (model.document_vectors, model.term_vectors)
    )
    return model.spectrum.select(
        "component", "sigma", doc_count.alias("documents"), term_count.alias("terms")
    )


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure latent-space drift between the saved model and the updated corpus, to decide whether to refit."""
    data = Dataset(spark, folder)
    return diagnostics.model_drift(
        data.model,
        fit_model(_build_updated_index(data), RANK, data.path("refitted-model")),
    )


def _build_updated_index(data: Dataset) -> Index:
    return changes.update_index(
        data.saved_index,
        data.table("article_changes"),
        TEXT,
        data.path("updated-index"),
    )
