"""Document clustering and classification using latent vectors as features."""

from uuid import uuid4

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, desc, lit, when

from undertone.functions import vectors
from undertone.linalg.products import mean_vector
from undertone.operators.model import Model
from undertone.sources.scratch import materialize
from undertone.sources.store import Store

# The classifier keeps one vector per label in memory, so high-cardinality columns such as free text are rejected.
MAX_LABELS = 10_000


def cluster_documents(model: Model, num_clusters: int = 20, seed: int = 0) -> DataFrame:
    """Run k-means on normalized document vectors and return ``(doc_id, cluster_id, distance)``.

    ``distance`` is measured to the cluster centroid. Documents with a near-zero vector get a null cluster and
    distance. No cluster is empty unless there are fewer distinct vectors than clusters.
    """
    documents = model.document_vectors
    is_nonzero = vectors.norm(col("vector")) > 0
    # K-means caches its own input, so the few remaining passes normalize V on read.
    points = documents.filter(is_nonzero).select(
        "doc_id", vectors.l2_normalize(col("vector")).alias("vector")
    )
    assignments = points.withColumn("features", array_to_vector(col("vector")))
    if num_clusters < 2 or assignments.isEmpty():
        assignments = assignments.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, maxIter=100, tol=1e-3, seed=seed, predictionCol="cluster_id"
        )
        assignments = kmeans.fit(assignments).transform(assignments)
    clustered = _reseed_empty_clusters(assignments, num_clusters).select(
        "doc_id", "cluster_id", "distance"
    )
    return clustered.unionByName(
        documents.filter(~is_nonzero).select("doc_id"), allowMissingColumns=True
    )


def train_classifier(model: Model, labels: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on normalized document vectors, using a ``(doc_id, label)`` table.

    Return a standard Spark ML pipeline model that supports ``save`` and ``load``, or ``None`` if there are no labels.
    """
    training_data = materialize(_with_features(model, labels.dropna()))
    num_labels = training_data.select("label").distinct().count()
    if num_labels > MAX_LABELS:
        raise ValueError(
            f"{num_labels} distinct labels are more than the {MAX_LABELS} that a classifier may have"
        )
    if num_labels == 0:
        return None
    label_indexer = StringIndexer(
        inputCol="label", outputCol="label_no", stringOrderType="frequencyDesc"
    ).fit(training_data)
    regression = LogisticRegression(
        labelCol="label_no", family="multinomial", regParam=0.03, maxIter=30, tol=1e-4
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return Pipeline(stages=[regression, label_converter]).fit(
        label_indexer.transform(training_data)
    )


def save_classifier(spark: SparkSession, classifier: PipelineModel, path: str) -> None:
    """Publish the classifier at ``path``. The previous version stays readable until the write completes."""
    store = Store(spark, path)
    folder = f"pipelines/{uuid4().hex}"
    classifier.save(f"{store.path}/{folder}")
    store.publish(store.write({}), kind="classifier", folder=folder)


def load_classifier(spark: SparkSession, path: str) -> PipelineModel:
    version = Store(spark, path).load("classifier")
    return PipelineModel.load(f"{version.path}/{version.properties['folder']}")


def classify(
    model: Model, classifier: PipelineModel | None, documents: DataFrame
) -> DataFrame:
    """Add ``predicted`` to a table with ``doc_id``. Documents with a near-zero vector get the most frequent label."""
    if classifier is None:
        return documents.withColumn("predicted", lit(None).cast("string"))
    predictions = classifier.transform(_with_features(model, documents))
    most_frequent_label = classifier.stages[-1].getLabels()[0]
    predicted = when(col("direction").isNull(), most_frequent_label).otherwise(
        col("predicted")
    )
    return predictions.select(*documents.columns, predicted.alias("predicted"))


def _with_features(model: Model, documents: DataFrame) -> DataFrame:
    joined = documents.join(model.document_vectors, "doc_id")
    normalized = joined.select(
        *documents.columns, vectors.l2_normalize(col("vector")).alias("direction")
    )
    return normalized.withColumn(
        "features", array_to_vector(coalesce("direction", vectors.zeros(model.rank)))
    )


def _reseed_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reseed empty clusters and add each document's ``distance`` to its centroid.

    Each empty cluster is assigned the document farthest from its centroid, along with that document's near-duplicates.
    """
    while True:
        centroids = dict(
            assignments.groupBy("cluster_id").agg(mean_vector(col("vector"))).collect()
        )
        with_distances = assignments.withColumn(
            "distance", _distance_to_centroid(centroids)
        )
        empty_ids = sorted(set(range(num_clusters)) - set(centroids))
        farthest = (
            with_distances.orderBy(desc("distance"), "doc_id").first()
            if empty_ids
            else None
        )
        if farthest is None or farthest.distance < vectors.NORM_EPSILON:
            nonempty_ids = lit(sorted(centroids)).cast("array<int>")
            return with_distances.withColumn(
                "cluster_id",
                array_position(nonempty_ids, col("cluster_id")).cast("int") - 1,
            )
        is_near_duplicate = (
            vectors.distance(col("vector"), vectors.vector_literal(farthest.vector))
            < farthest.distance / 2
        )
        assignments = assignments.withColumn(
            "cluster_id",
            when(is_near_duplicate, empty_ids[0]).otherwise(col("cluster_id")),
        )
        assignments = materialize(assignments.select("doc_id", "vector", "cluster_id"))


def _distance_to_centroid(centroids: dict[int, list[float]]) -> Column:
    centroid_literals = [
        vectors.vector_literal(centroids.get(cluster_id, np.zeros(0)))
        for cluster_id in range(max(centroids, default=0) + 1)
    ]
    return vectors.distance(col("vector"), array(*centroid_literals)[col("cluster_id")])
