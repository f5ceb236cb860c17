"""Jobs that run each text analysis stage over all articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from undertone.functions.text import normalize, keep_words, remove_words
from undertone.operators.analysis import Analyzer
from undertone.plans.dataset import TEXT, Dataset


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strip punctuation and non-ASCII characters from each description and convert it to lowercase."""
    return (
        Dataset(spark, folder)
        .texts()
        .select("doc_id", normalize(col(TEXT)).alias("normalized"))
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split each normalized description on whitespace and count the tokens."""
    tokens = (
        Dataset(spark, folder)
        .texts()
        .select("doc_id", Analyzer(stop_words=()).tokens(TEXT).alias("tokens"))
    )
    return tokens.withColumn("token_count", size("tokens"))


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Stem each article's tokens, including stop words."""
    return (
        Dataset(spark, folder)
        .texts()
        .select("doc_id", Analyzer(stop_words=()).stems(TEXT).alias("stems"))
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Filter stop words from each article's stems, returning both the kept and removed stems."""
    stems = col("stems")
    stop_words = Dataset(spark, folder).analyzer.stop_words
    kept_stems = remove_words(stems, stop_words)
    removed_stems = keep_words(stems, stop_words)
    return stem_tokens(spark, folder).select(
        "doc_id", kept_stems.alias("kept"), removed_stems.alias("removed")
    )


def analyze_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's index terms in text order, along with its original title."""
    data = Dataset(spark, folder)
    return data.analyzer.analyze(data.texts(), TEXT, keep=["doc_id", "title"])


def term_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per term occurrence, with its position among the article's terms."""
    data = Dataset(spark, folder)
    return data.analyzer.occurrences(data.texts(), TEXT, keep=["doc_id"])
