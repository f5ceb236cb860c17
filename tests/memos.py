"""Index terms for the nine memo titles in Deerwester et al. (1990), "Indexing by Latent Semantic Analysis"."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from undertone.sources.tables import create_small_table

MEMOS = [
    "human interface computer",
    "computer survey user system response time",
    "eps user interface system",
    "system human system eps",
    "user response time",
    "trees",
    "graph trees",
    "graph minors trees",
    "graph minors survey",
]

CHANGES_SCHEMA = "change_id bigint, doc_id bigint, change_kind string, text string, changed_at timestamp"


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hour)


def words(text: str | None) -> Counter:
    return Counter((text or "").split())


def make_corpus(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return create_small_table(spark, texts.items(), "doc_id bigint, text string")


def make_queries(spark: SparkSession, *texts: str | None) -> DataFrame:
    return create_small_table(
        spark, enumerate(texts), "query_id bigint, query_text string"
    )


CHANGES = [
    (1, 0, "delete", None, timestamp_at_hour(5)),
    (2, 0, "upsert", "older than the delete", timestamp_at_hour(4)),
    (3, 1, "delete", None, timestamp_at_hour(1)),
    (4, 1, "upsert", "user novelty novelty", timestamp_at_hour(2)),
    (6, 2, "upsert", None, timestamp_at_hour(3)),
    (5, 2, "upsert", "same instant but a lower id", timestamp_at_hour(3)),
    (7, 20, "upsert", "graph trees", timestamp_at_hour(30)),
    (7, 20, "upsert", "graph trees", timestamp_at_hour(30)),
    (8, 21, "delete", None, timestamp_at_hour(1)),
    (9, None, "upsert", "no id", timestamp_at_hour(1)),
    (10, 3, "Upsert", "wrong case", timestamp_at_hour(1)),
    (11, 3, None, None, timestamp_at_hour(1)),
]
CHANGED_MEMOS = dict(enumerate(MEMOS[3:], 3)) | {
    1: "user novelty novelty",
    2: None,
    20: "graph trees",
}
