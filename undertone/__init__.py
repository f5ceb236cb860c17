"""Undertone: latent semantic search on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from undertone.operators.analysis import Analyzer
from undertone.operators.evaluation import GroundTruth, evaluate_model
from undertone.operators.index import (
    Index,
    build_index,
    import_posting_lists,
    load_index,
)
from undertone.operators.model import (
    Model,
    fit_corpus,
    fit_model,
    load_model,
    save_model,
)
from undertone.operators.search import attach, search, search_text
from undertone.session import create_session
from undertone.sources.scratch import scratch_scope
from undertone.sources.store import IncompleteError

__all__ = [
    "Analyzer",
    "GroundTruth",
    "IncompleteError",
    "Index",
    "Model",
    "attach",
    "build_index",
    "create_session",
    "evaluate_model",
    "fit_corpus",
    "fit_model",
    "import_posting_lists",
    "load_index",
    "load_model",
    "save_model",
    "scratch_scope",
    "search",
    "search_text",
]

# Serialise task code by value with each job, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
