import os
from collections import defaultdict
from pathlib import Path

import pytest

from tests.brute_force import DenseModel, term_counts
from tests.helpers import open_database
from tests.memos import MEMOS
from tests.odd_rows import copy_with_edge_case_rows
from undertone.limits import BROADCAST_BYTES, TASK_ROWS
from undertone.operators.analysis import Analyzer
from undertone.operators.index import build_index
from undertone.operators.model import fit_model
from undertone.plans.dataset import WORKSPACE
from undertone.session import create_session
from undertone.sources.tables import create_small_table


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that job tests run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        WORKSPACE: str(tmp_path_factory.mktemp("workspace")),
        # The tests run thousands of tiny jobs, for which JIT optimisation costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return create_session("undertone-tests", settings)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            overridden_keys.append(name)
            spark.conf.set(name, str(value))

    yield apply_settings
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def scratch_bytes(tmp_path, monkeypatch):
    """Use an isolated scratch folder and return a function that sums the sizes of its Parquet files in bytes."""
    folder = tmp_path / "shared"
    monkeypatch.setattr(
        "undertone.sources.scratch.shared_folder", lambda spark: str(folder)
    )
    return lambda: sum(file.stat().st_size for file in folder.rglob("*.parquet"))


@pytest.fixture
def tight_limits(configure):
    """Lower the limits so that small inputs exercise the code paths for data that is too large to broadcast."""
    configure(
        {
            BROADCAST_BYTES.setting: 600,
            TASK_ROWS.setting: 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def memos(spark):
    return create_small_table(spark, enumerate(MEMOS), "doc_id bigint, text string")


@pytest.fixture(scope="session")
def memo_index(memos, tmp_path_factory):
    return build_index(
        memos, Analyzer(stop_words=(), stemming=False), tmp_path_factory.mktemp("index")
    )


@pytest.fixture(scope="session")
def memo_model(memo_index, tmp_path_factory):
    return fit_model(memo_index, 2, tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="session")
def folder(request, tmp_path_factory) -> str:
    target = tmp_path_factory.mktemp("odd tables")
    copy_with_edge_case_rows(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set"),
        target,
    )
    return str(target)


@pytest.fixture(scope="session")
def database(folder):
    return open_database(folder)


@pytest.fixture(scope="session")
def articles(database):
    return term_counts(database, "SELECT doc_id, description FROM articles")


@pytest.fixture(scope="session")
def queries(database):
    return term_counts(database, "SELECT query_id, query_text FROM test_queries")


@pytest.fixture(scope="session")
def relevant(database):
    """Return the set of relevant document IDs for each judged query."""
    doc_ids_by_query = defaultdict(set)
    for query_id, doc_id in database.sql(
        "FROM judgments SEMI JOIN test_queries USING (query_id)"
    ).fetchall():
        doc_ids_by_query[query_id].add(doc_id)
    return dict(doc_ids_by_query)


@pytest.fixture(scope="session")
def dense(articles):
    return DenseModel(articles)
