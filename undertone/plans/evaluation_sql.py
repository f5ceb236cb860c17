"""DuckDB reference queries for ranking and evaluating runs from external search engines."""

from undertone.plans.indexing_sql import ARTICLE_INDEX
from undertone.plans.retrieval_sql import QUERY_ANALYSIS

_RANKED_CTE = """
ranked AS (
    SELECT run_name, query_id, doc_id, max(score) AS score,
           CAST(row_number() OVER (PARTITION BY run_name, query_id ORDER BY max(score) DESC, doc_id) AS INTEGER) AS rank
    FROM run_hits WHERE isfinite(score) GROUP BY run_name, query_id, doc_id)"""

# "tasks" has one row per run and judged query; "successes" has one row per relevant hit.
_JUDGED_CTES = f"""
{_RANKED_CTE},
runs AS (SELECT DISTINCT run_name FROM run_hits),
judged AS (
    SELECT query_id, count(DISTINCT doc_id) AS r FROM judgments JOIN test_queries USING (query_id) GROUP BY query_id),
tasks AS (SELECT query_id, r, unnest((SELECT list(run_name) FROM runs)) AS run_name FROM judged),
successes AS (
    SELECT run_name, query_id, rank, row_number() OVER (PARTITION BY run_name, query_id ORDER BY rank) AS found
    FROM ranked SEMI JOIN judgments USING (query_id, doc_id)),
outcomes AS (SELECT * FROM tasks LEFT JOIN successes USING (run_name, query_id)),
precisions AS (
    SELECT run_name, query_id, coalesce(sum(found / rank) FILTER (rank <= r), 0) / r AS ap
    FROM outcomes GROUP BY run_name, query_id, r)"""

HITS_WITH_ARTICLES = """
SELECT query_id, run_name, doc_id, score, journal_id, title FROM run_hits LEFT JOIN articles USING (doc_id)"""

TOP_HITS = f"""
WITH {_RANKED_CTE}
SELECT run_name, query_id, rank, doc_id, score, title, description
FROM ranked LEFT JOIN articles USING (doc_id) WHERE rank <= 5"""

MEAN_AVERAGE_PRECISION = f"""
WITH {_JUDGED_CTES}
SELECT run_name, count(ap) AS queries, avg(ap) AS mean_ap
FROM runs LEFT JOIN precisions USING (run_name) GROUP BY run_name"""

NDCG = f"""
WITH {_JUDGED_CTES},
gains AS (
    SELECT run_name, cutoff,
           list_sum(list_transform(generate_series(1, least(cutoff, r)), lambda i: 1 / log2(i + 1))) AS ideal,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= least(cutoff, r)), 0) AS gain,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= cutoff), 0) AS deep_gain
    FROM (SELECT *, unnest([5, 10, 20, 40]) AS cutoff FROM outcomes) GROUP BY run_name, query_id, r, cutoff)
SELECT run_name, cutoff, avg(gain / ideal) AS ndcg, avg(deep_gain / ideal) AS ndcg_deep
FROM (SELECT run_name, unnest([5, 10, 20, 40]) AS cutoff FROM runs) LEFT JOIN gains USING (run_name, cutoff)
GROUP BY run_name, cutoff"""

PRECISION_RECALL_CURVE = f"""
WITH {_JUDGED_CTES},
levels AS (SELECT run_name, CAST(unnest(generate_series(0, 100, 10)) AS INTEGER) AS recall_percent FROM runs),
points AS (
    SELECT run_name, recall_percent, coalesce(max(found / rank) FILTER (100 * found >= recall_percent * r), 0) AS best
    FROM outcomes JOIN levels USING (run_name) GROUP BY run_name, query_id, recall_percent)
SELECT run_name, recall_percent, avg(best) AS mean_precision
FROM levels LEFT JOIN points USING (run_name, recall_percent) GROUP BY run_name, recall_percent"""

RUN_COMPARISONS = f"""
WITH {_JUDGED_CTES},
differences AS (
    SELECT a.run_name AS run_a, b.run_name AS run_b, of_a.ap - of_b.ap AS d
    FROM runs a JOIN runs b ON a.run_name < b.run_name
    LEFT JOIN precisions of_a ON of_a.run_name = a.run_name
    LEFT JOIN precisions of_b ON of_b.run_name = b.run_name AND of_b.query_id = of_a.query_id)
SELECT run_a, run_b,
       count(*) FILTER (d > 1e-9) AS wins, count(*) FILTER (d < -1e-9) AS losses,
       count(*) FILTER (abs(d) <= 1e-9) AS ties,
       avg(d) AS mean_difference,
       CASE WHEN stddev_samp(d) >= 1e-9 THEN avg(d) / stddev_samp(d) * sqrt(count(d)) END AS t_value
FROM differences GROUP BY run_a, run_b"""

JUDGMENT_POOL = f"""
WITH {_RANKED_CTE}
SELECT query_id, doc_id, title, count(*) AS runs, min(rank) AS best_rank
FROM ranked JOIN test_queries USING (query_id) JOIN articles USING (doc_id) ANTI JOIN judgments USING (query_id, doc_id)
WHERE rank <= 40 GROUP BY query_id, doc_id, title"""

JUDGMENT_AUDIT = f"""
WITH {ARTICLE_INDEX}, {QUERY_ANALYSIS},
ids AS (SELECT query_id FROM test_queries UNION SELECT query_id FROM judgments)
SELECT query_id,
       query_id IN (SELECT query_id FROM test_queries) AS has_query,
       query_id IN (SELECT id FROM query_counts JOIN postings USING (term)) AS answerable,
       count(DISTINCT doc_id) AS relevant_count,
       count(doc_id) - count(DISTINCT doc_id) AS repeats,
       count(DISTINCT doc_id) FILTER (length IS NULL) AS missing,
       count(DISTINCT doc_id) FILTER (length = 0) AS termless
FROM ids LEFT JOIN judgments USING (query_id) LEFT JOIN lengths USING (doc_id)
GROUP BY query_id"""
