import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def tables(request) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to a dataset with enough labelled rows to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def corpus(tables, tmp_path_factory) -> str:
    """Copy the corpus tables with edge-case rows appended and return the output path."""
    edge_case_rows = {
        "documents": [
            {"doc_id": 2**40 + 7 * i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": 2**40 + i, "url": url}
            for i, url in enumerate(
                [
                    None,
                    "",
                    "a.net/x",
                    "HTTP://A.Example.NET/en/?x",
                    "ftp://net",
                    "http://xnet/",
                ]
            )
        ],
        "labels": [{"doc_id": None, "toxic": 1}, {"doc_id": 1, "toxic": None}],
        "embeddings": [{"vec_id": 2**40, "embedding": None}],
    }
    target = tmp_path_factory.mktemp("odd corpus")
    for name, rows in edge_case_rows.items():
        table = pq.read_table(tables / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )
    return str(target)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str | None]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def empty_corpus(corpus, tmp_path_factory) -> str:
    target = tmp_path_factory.mktemp("empty corpus")
    for file in Path(corpus).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), target / file.name)
    return str(target)
