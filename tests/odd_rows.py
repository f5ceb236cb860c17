"""Copy a dataset and append synthetic edge-case rows to every table."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)
DAY = timedelta(days=1)
UNICODE_TEXT = "Café ÜBER naïve Kelvin ΟΔΟΣ İstanbul 東京 \U0001d400x 🙂 x^2 a_b - don't\x0bend.Start"


def copy_with_edge_case_rows(source: Path, target: Path) -> None:
    articles = pq.read_table(source / "articles.parquet").drop_null().to_pylist()
    first_id, second_id = (article["doc_id"] for article in articles[:2])
    text = max((article["description"] for article in articles[:5]), key=len)
    excerpt = " ".join(text.split()[:12])
    edge_case_rows = {
        "articles": [
            (-7, None, None, None, None),
            (-5, 1, "optics", "", ""),
            (0, 1, None, "\U0001f642", "?! the of"),
            (1, 2, "optics", "￮", UNICODE_TEXT),
            (2, 3, None, " padded ", "qqisolated zzalone"),
            (3, 3, None, None, "qqisolated zzalone"),
            (
                2**63 - 1,
                None,
                "Optics",
                "Same",
                "yyy syzygy ayying agreed feed ies sses skies controlling",
            ),
            *((100 + i, 4, None, "Same", text) for i in range(30)),
        ],
        "article_changes": [
            (-1, first_id, "delete", None, None, None, None, NOON + 9000 * DAY, NOON),
            (
                -2,
                first_id,
                "upsert",
                1,
                None,
                "Older than the delete",
                text,
                NOON,
                NOON + DAY,
            ),
            (-3, second_id, "upsert", None, None, None, None, NOON + 9000 * DAY, NOON),
            (-4, second_id, "delete", None, None, None, None, NOON + 9000 * DAY, NOON),
            (-5, 50, "upsert", 1, None, "New", f"{excerpt} neverseen", NOON, NOON),
            (-5, 50, "upsert", 1, None, "New", f"{excerpt} neverseen", NOON, NOON),
            (-6, None, "upsert", 1, None, None, text, NOON, NOON),
            (-7, 51, "UPSERT", 1, None, None, text, NOON, NOON),
            (-8, 52, None, 1, None, None, text, NOON, NOON),
            (-9, 53, "delete", None, None, None, None, NOON, NOON),
            (-10, 100, "upsert", 4, None, "Same", text, NOON, NOON),
        ],
        "test_queries": [
            (-1, text),
            (-2, None),
            (-3, "qqisolated"),
            (-4, UNICODE_TEXT),
            (-6, excerpt.upper()),
        ],
        "judgments": [
            (-1, 100),
            (-1, 100),
            (-1, 129),
            (-1, 999),
            (-2, first_id),
            (-3, 2),
            (-4, -7),
            (-99, first_id),
        ],
        "run_hits": [
            (-1, "Odd", 100, 1.0),
            (-1, "Odd", 100, math.inf),
            (-1, "Odd", 129, -0.0),
            (-1, "Odd", 130, 0.0),
            (-1, "Odd", 999, -2.0),
            (-1, "Odd", 5, -math.inf),
            (-99, "Odd", first_id, 1.0),
            (-1, "unscored", 100, math.nan),
            (-1, "unscored", 129, None),
        ],
        "search_requests": [
            (-1, excerpt, 2000, NOON, NOON + DAY),
            (-2, excerpt.upper(), 1, NOON, NOON + DAY + timedelta(microseconds=1)),
            (-3, None, None, NOON, NOON),
            (-4, excerpt, 0, NOON, NOON),
            (-5, "qqisolated", 3, NOON, NOON),
            (
                -6,
                "zzalo zalon zzzalon zzelon é",
                None,
                NOON - 20000 * DAY,
                NOON - 20000 * DAY,
            ),
            (-1, excerpt, 2000, NOON, NOON + DAY),
        ],
        "stop_words": [("Upper",)],
        "documents": [
            (-1, None, None, "s", 0),
            (-2, UNICODE_TEXT, "el", "s", 1),
            (-3, UNICODE_TEXT * 40, None, "s", 1),
        ],
        "benchmark": [(-1, None), (-2, "οδος İSTANBUL \U0001d400X")],
    }
    for table_name, extra_rows in edge_case_rows.items():
        table = pq.read_table(source / f"{table_name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in extra_rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, extra_table]), target / f"{table_name}.parquet"
        )
