"""Daily reports maintained by streaming jobs. Late-arriving rows update the report for their event date."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from undertone.operators.analysis import Analyzer
from undertone.operators.changes import upserts
from undertone.operators.index import Index
from undertone.operators.model import Model
from undertone.operators.ranking import top_n_per_group
from undertone.sources.scratch import materialize
from undertone.sources.store import Patch, Store
from undertone.sources.tables import create_small_table
from undertone.streaming.feeds import (
    REQUEST_SCHEMA,
    BatchLog,
    deduplicate_stream,
    start_batches,
)

DAY_MICROSECONDS = 24 * 60 * 60 * 1_000_000


class DailyCounts:
    """A persisted ``count`` per ``day`` and ``term``, and a report derived from each day's counts.

    Each batch overwrites only the affected days and commits its ID in the same version, so replays are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._store = Store(spark, f"{path}/daily")
        self._summarize = summarize
        if self._store.is_empty():
            counts = create_small_table(
                spark, [], "day date, term string, count bigint"
            )
            draft = self._store.write({"counts": counts, "report": summarize(counts)})
            self._store.publish(draft, kind="daily report", batch_id=-1)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        current_version = self._store.load("daily report")
        if batch_id <= current_version.properties["batch_id"]:
            return
        counts = materialize(counts)
        affected_days = counts.select("day").distinct()
        combined_counts = (
            current_version.read("counts")
            .join(affected_days, "day", "left_semi")
            .unionByName(counts)
        )
        totals = materialize(
            combined_counts.groupBy("day", "term").agg(F.sum("count").alias("count"))
        )
        patches = {
            "counts": Patch(totals, affected_days),
            "report": Patch(self._summarize(totals), affected_days),
        }
        self._store.publish(
            self._store.write(patches, current_version), batch_id=batch_id
        )
        self._store.remove_superseded()


def read_daily_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest report written by ``track_query_trends`` or ``track_vocabulary_drift``."""
    return Store(spark, f"{path}/daily").load("daily report").read("report")


def open_late_request_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, f"{path}/late", REQUEST_SCHEMA)


def track_query_trends(
    requests: DataFrame,
    analyzer: Analyzer,
    path: str,
    top: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Report ``(day, rank, term, requests)`` for each UTC day's top terms by request count.

    Requests that arrive more than 24 hours late go to a separate log instead (see ``open_late_request_log``).
    """
    spark = requests.sparkSession
    is_late = unix_micros("arrived_at") - unix_micros("requested_at") > DAY_MICROSECONDS

    def rank_top_terms(counts: DataFrame) -> DataFrame:
        ranked = top_n_per_group(counts, ["day"], [desc("count"), "term"], top)
        return ranked.select("day", "rank", "term", col("count").alias("requests"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late_log.append(batch.filter(is_late), batch_id)
        on_time = batch.filter(~is_late).withColumn("day", _utc_date("requested_at"))
        daily_counts.add(
            analyzer.term_counts(on_time, "query_text", ["day"])
            .groupBy("day", "term")
            .count(),
            batch_id,
        )

    daily_counts = DailyCounts(spark, path, rank_top_terms)
    late_log = open_late_request_log(spark, path)
    return start_batches(
        deduplicate_stream(requests, "request_id"), path, process_batch, interval
    )


def track_vocabulary_drift(
    changes: DataFrame,
    baseline: Index | Model,
    path: str,
    text: str = "text",
    interval: str | None = None,
) -> StreamingQuery:
    """Report the out-of-vocabulary rate of upserted text per UTC day, measured against a frozen vocabulary."""
    # These sentinels cannot collide with real terms. They track each day's upserts and in-vocabulary occurrences.
    upsert_sentinel = " upserts"
    known_sentinel = " known"
    term = col("term")

    def summarize_drift(counts: DataFrame) -> DataFrame:
        def sum_if(condition: Column) -> Column:
            return F.sum(when(condition, col("count")).otherwise(0))

        is_unknown = ~term.isin(upsert_sentinel, known_sentinel)
        return counts.groupBy("day").agg(
            sum_if(term == upsert_sentinel).alias("upserts"),
            sum_if(term != upsert_sentinel).alias("occurrences"),
            sum_if(is_unknown).alias("unknown_occurrences"),
            count_if(is_unknown).alias("unknown_terms"),
            try_divide(sum_if(is_unknown), sum_if(term != upsert_sentinel)).alias(
                "unknown_share"
            ),
        )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        terms = (
            baseline.analyzer.term_counts(df, text, ["day"])
            .groupBy("day", "term")
            .agg(F.sum("tf").alias("count"))
        )
        term_or_sentinel = (
            when(col("df").isNull(), term).otherwise(known_sentinel).alias("term")
        )
        counts = terms.join(baseline.terms, "term", "left").select(
            "day", term_or_sentinel, "count"
        )
        counts = counts.union(df.select("day", lit(upsert_sentinel), lit(1)))
        daily_counts.add(
            counts.groupBy("day", "term").agg(F.sum("count").alias("count")), batch_id
        )

    daily_counts = DailyCounts(changes.sparkSession, path, summarize_drift)
    upsert_stream = upserts(changes).select(
        "change_id", _utc_date("changed_at").alias("day"), text
    )
    return start_batches(
        deduplicate_stream(upsert_stream, "change_id"), path, process_batch, interval
    )


def _utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    return date_from_unix_date(
        ((micros - pmod(micros, DAY_MICROSECONDS)) / DAY_MICROSECONDS).cast("int")
    )
