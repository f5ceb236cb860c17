"""Jobs that run the operators on a directory of Parquet tables, each called as ``job(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Vocabulary files are read from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from undertone.llm import bpe, packing, url_filter
from undertone.llm.embedding_dedup import embedding_components
from undertone.llm.language import LanguageModel, fit_languages, identify_languages
from undertone.llm.line_dedup import remove_repeated_lines
from undertone.llm.simhash import simhash_components
from undertone.llm.tokenizer import Tokenizer
from undertone.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from undertone.sources.tables import create_small_table, repartition_for_parallelism

ENCODING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# (number of folds, index of the fold held out from training)
TOXICITY_FOLDS = (5, 0)
LANGUAGE_FOLDS = (4, 2)

URL_RULES = [
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
]


def detect_toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and list its toxic passages. ``held_out`` flags the evaluation set."""
    scored_df = score_toxicity(
        _load_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(*TOXICITY_FOLDS),
        "score",
        "predicted",
        "p_value",
        "passages",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of both outputs for comparison with another tokenizer."""
    tokenizer = _load_tokenizer(ENCODING_VOCABULARY, tokenizer_dir)
    return bpe.round_trip(
        _load_documents(spark, data_dir).select("doc_id", "text"), tokenizer
    ).select(
        "doc_id",
        bpe.id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line in the corpus."""
    return remove_repeated_lines(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into training sequences; see ``build_packing_plan``."""
    return build_packing_plan(_load_documents(spark, data_dir), tokenizer_dir)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. ``held_out`` flags the evaluation set."""
    predictions_df = identify_languages(
        _load_documents(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id", _is_held_out(*LANGUAGE_FOLDS), "lang_pred", "score", "bits_per_byte"
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity >= 0.9 and pick a representative for each."""
    return embedding_components(_table(spark, data_dir, "embeddings"))


def apply_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to every page, using links declared in its HTML and conventional redirects as aliases."""
    pages_df = _table(spark, data_dir, "pages")
    links_df = url_filter.extract_declared_links(pages_df).union(
        url_filter.infer_redirects(pages_df)
    )
    rules_df = create_small_table(spark, URL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.filter_urls(
        pages_df.select("page_id", "url"), rules_df, links_df
    ).drop("url")


def deduplicate_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose SimHash fingerprints are within Hamming distance 3."""
    return simhash_components(_load_documents(spark, data_dir))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels_df = _table(spark, data_dir, "labels").filter(~_is_held_out(*TOXICITY_FOLDS))
    return fit_toxicity(_table(spark, data_dir, "documents"), labels_df)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    return fit_languages(
        _table(spark, data_dir, "documents").filter(~_is_held_out(*LANGUAGE_FOLDS))
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents. Each chunk's token ids are replaced by a checksum to avoid shuffling them."""
    encoded_df = bpe.encode(
        documents.select("doc_id", "text"),
        _load_tokenizer(PACKING_VOCABULARY, tokenizer_dir),
    )
    chunks_df = packing.chunk_documents(encoded_df, END_OF_DOCUMENT)
    metadata_df = chunks_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(
        metadata_df, packing.compute_shard_count(documents.count())
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(_table(spark, data_dir, "documents"), "doc_id")


def _load_tokenizer(filename: str, tokenizer_dir: str | None) -> Tokenizer:
    return Tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    """Flag documents in the held-out fold. A document with a null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(held_out_fold)
        .alias("held_out")
    )
