"""A folder of Parquet tables, with the index and model shared by the jobs that read it."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from undertone.operators.analysis import Analyzer, read_stop_words
from undertone.operators.evaluation import GroundTruth
from undertone.operators.index import Index, build_index, load_index
from undertone.operators.model import Model, load_or_fit_model, load_model
from undertone.sources.scratch import shared_folder
from undertone.sources.store import Store
from undertone.sources.tables import repartition_for_parallelism
from undertone.streaming.feeds import CHANGE_SCHEMA, REQUEST_SCHEMA

TEXT = "description"
RANK = 100

# Config key for a persistent folder of indexes and models, so that later runs can reuse them. If unset,
# each application starts with its own empty folder under spark.checkpoint.dir.
WORKSPACE = "spark.undertone.workspace"

SCHEMAS = {
    # The main corpus and its change feed of upserts and deletes.
    "articles": "doc_id bigint, journal_id bigint, subject string, title string, description string",
    "article_changes": CHANGE_SCHEMA,
    # Test queries, their relevance judgments, and runs from external search engines.
    "test_queries": "query_id bigint, query_text string",
    "judgments": "query_id bigint, doc_id bigint",
    "run_hits": "query_id bigint, run_name string, doc_id bigint, score double",
    # User search log.
    "search_requests": REQUEST_SCHEMA,
    "stop_words": "word string",
    # Long multilingual documents, and benchmark passages to match against them.
    "documents": "doc_id bigint, text string, lang string",
    "benchmark": "item_id bigint, text string",
}


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def texts(self, name: str = "articles") -> DataFrame:
        """Read a corpus and repartition it for text analysis."""
        return repartition_for_parallelism(self.table(name), "doc_id")

    def path(self, name: str) -> str:
        """Return the storage path for an artifact derived from this dataset."""
        default_workspace = (
            f"{shared_folder(self.spark)}/saved/{self.spark.sparkContext.applicationId}"
        )
        digest = hashlib.sha256(self.folder.encode()).hexdigest()[:16]
        return f"{self.spark.conf.get(WORKSPACE, default_workspace)}/{digest}/{name}"

    @cached_property
    def analyzer(self) -> Analyzer:
        return Analyzer(read_stop_words(self.table("stop_words").select("word")))

    @cached_property
    def titles(self) -> DataFrame:
        return self.table("articles").select("doc_id", "title")

    @cached_property
    def queries(self) -> DataFrame:
        return self.table("test_queries")

    @cached_property
    def truth(self) -> GroundTruth:
        return GroundTruth(self.queries, self.table("judgments"))

    @cached_property
    def index(self) -> Index:
        """The article index. A saved index is reused if it matches the current article texts."""
        return build_index(
            self.table("articles"), self.analyzer, self.path("index"), TEXT
        )

    @cached_property
    def model(self) -> Model:
        """The rank-100 TF-IDF model of the articles. A saved model is reused if it matches the index."""
        return load_or_fit_model(self.index, RANK, self.path("model"))

    @cached_property
    def saved_index(self) -> Index:
        """The saved index, loaded without a staleness check. Built only if never saved; raises if corrupt."""
        path = self.path("index")
        return (
            self.index
            if Store(self.spark, path).is_empty()
            else load_index(self.spark, path)
        )

    @cached_property
    def saved_model(self) -> Model:
        """The saved model, loaded without a staleness check. Fitted only if never saved; raises if corrupt."""
        path = self.path("model")
        return (
            self.model
            if Store(self.spark, path).is_empty()
            else load_model(self.spark, path)
        )
