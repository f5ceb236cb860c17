"""Toxic passage detection using maximal-scoring segments.

1. Each word is scored by its toxic-to-clean log-odds, smoothed with a Dirichlet prior (Monroe et al. 2008),
   minus a constant drift so that ordinary text scores below zero.
2. A single linear scan finds all maximal-scoring segments in a document.
3. In clean text of ``n`` words, the expected number of segments scoring at least ``s`` is ``K n exp(-lambda s)``,
   so the top score follows an extreme value distribution (Karlin and Altschul 1990). This gives each segment a
   p-value and normalizes for document length.
4. A document's top segments are combined using sum statistics (Karlin and Altschul 1993), and a logistic curve
   maps the result to a probability.

Both calibrations use leave-one-out scores, which exclude each labelled document from the term counts.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate
from math import exp, expm1, lgamma, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from undertone.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    slice_bounds,
    with_summary_columns,
)
from undertone.llm.columns import named, text_or_empty
from undertone.llm.fingerprints import sketch
from undertone.llm.segments import Segment, find_maximal_segments
from undertone.sources.scratch import materialize, scratch_scope

WORD_PATTERN = re.compile(r"\w+")

# Word prefixes of these lengths also count as terms, to cover inflected forms missing from the labelled data.
STEM_LENGTHS = (4, 5, 6)

LABELS_PER_CLASS = 20_000
LEXICON_SIZE = 200_000

# Dirichlet prior pseudo-count per term, split between the classes in proportion to their size.
PRIOR_COUNT = 1.0

# Prior assumption: about one in this many terms is associated with toxicity.
PRIOR_ODDS_AGAINST = 2000.0

DRIFT = 0.5
SIGNIFICANCE = 0.05

SCORES_SCHEMA = (
    "score double, predicted int, p_value double, "
    "passages array<struct<start: int, stop: int, score: double, p_value: double>>"
)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores in clean text, where ``rate`` is K and ``decay`` is lambda."""

    rate: float
    decay: float

    def surprise(self, score: float, num_words: int) -> float:
        """Return the negative log of the expected number of segments scoring at least ``score`` in clean text."""
        return self.decay * score - log(self.rate * num_words)

    def p_value(self, score: float, num_words: int) -> float:
        return -expm1(-exp(-self.surprise(score, num_words)))

    def evidence(self, scores: list[float], num_words: int) -> float:
        """Return the combined significance of the top segments on a log scale.

        The top ``r`` normalized scores sum to at least ``x`` with probability about ``exp(-x) x^(r-1) / (r! (r-1)!)``.
        The most significant ``r`` is used. To correct for multiple testing, each extra segment doubles the probability.
        """
        if not scores:
            return 0.0
        normalized_scores = sorted(
            (self.surprise(score, num_words) for score in scores), reverse=True
        )
        min_p_value = self.p_value(max(scores), num_words)
        max_evidence = -log(min_p_value) if min_p_value else normalized_scores[0]
        for i, total in enumerate(
            accumulate(score for score in normalized_scores if score > 0)
        ):
            # The approximation only holds in the tail, so clamp the sum to at least the mode.
            total = max(total, i)
            max_evidence = max(
                max_evidence, total - i * log(2 * total) + lgamma(i + 2) + lgamma(i + 1)
            )
        return log1p(max_evidence)


@dataclass(frozen=True)
class ToxicityModel:
    log_odds: dict[str, float]
    clean: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> list[tuple]:
        """Score a batch of texts and return the columns of ``SCORES_SCHEMA``."""
        return list(
            zip(
                *(
                    self._verdict(*scan_result)
                    for scan_result in _find_text_segments(texts, self.log_odds)
                )
            )
        )

    def _verdict(self, text: str, num_words: int, segments: list[Segment]) -> tuple:
        p_values = [
            self.clean.p_value(segment.score, num_words) for segment in segments
        ]
        min_p_value = min(p_values, default=1.0)
        spans = (
            [word.span() for word in WORD_PATTERN.finditer(text)]
            if min_p_value <= SIGNIFICANCE
            else []
        )
        passages = [
            (
                spans[segment.start][0],
                spans[segment.stop - 1][1],
                segment.score,
                p_value,
            )
            for segment, p_value in zip(segments, p_values)
            if p_value <= SIGNIFICANCE
        ]
        evidence = self.clean.evidence(
            [segment.score for segment in segments], num_words
        )
        score = float(_logistic(self.intercept + self.slope * evidence))
        return score, int(score >= 0.5), min_p_value, passages


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    labels_per_class: int = LABELS_PER_CLASS,
    lexicon_size: int = LEXICON_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a hash-based sample of at most ``labels_per_class`` labels per class and keeps the top
    ``lexicon_size`` terms by weight. Null ids and labels are ignored, and conflicting labels resolve to toxic.
    Exact and near duplicates count once. If either class has no examples, the model finds no passages and gives
    every text the same score.

    A second pass counts terms separately for the toxic examples in which the initial lexicon finds no passage.
    Terms from a rare language or type of abuse reach significance much sooner there than among all toxic examples.
    """
    with scratch_scope():
        sampled_labels, sampling_offset = _sample_labels(
            labels, labels_per_class, doc_id
        )
        texts = documents.select(
            named(doc_id).alias("id"), text_or_empty(text).alias("text")
        )
        examples = materialize(_build_training_examples(texts, sampled_labels))
        counts = _aggregate_term_counts(examples)
        _, *loo_lexicons = _build_lexicons(counts, counts.limit(0), lexicon_size)
        initial_model = ToxicityModel(
            loo_lexicons[1],
            _fit_null_distribution(
                _collect_leave_one_out_scores(
                    examples.filter("toxic = 0"), loo_lexicons
                )
            ),
            0.0,
            0.0,
        )
        unexplained = score_toxicity(
            examples.filter("toxic = 1"), initial_model
        ).filter(col("p_value") > SIGNIFICANCE)
        log_odds, *loo_lexicons = _build_lexicons(
            counts, _aggregate_term_counts(unexplained), lexicon_size
        )
        loo_scores = _collect_leave_one_out_scores(examples, loo_lexicons)

    null_distribution = _fit_null_distribution(loo_scores)
    evidence = np.array(
        [null_distribution.evidence(row.scores, row.words) for row in loo_scores]
    )
    intercept, slope = _fit_logistic_curve(
        evidence, np.array([row.toxic for row in loo_scores])
    )
    return ToxicityModel(
        log_odds, null_distribution, intercept + sampling_offset, slope
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, ``predicted``, ``p_value`` and ``passages`` columns without a shuffle.

    ``passages`` lists every significant segment in the full text as a zero-based code point range ``[start, stop)``.
    ``p_value`` is that of the top segment. A text that is null or has no words gets no passages, a ``p_value`` of 1
    and the minimum score. Several segments can make a text toxic even if none is individually significant.
    """
    return with_summary_columns(
        documents, text_or_empty(text), model.judge, SCORES_SCHEMA
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all ``WORD_PATTERN`` matches and each text's offsets into that array."""
    data, offsets = get_bytes_and_offsets(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_char_start = (data & 0xC0) != 0x80
    in_word = _build_word_char_mask()[code_points][
        np.cumsum(is_char_start, dtype=np.int32) - 1
    ]
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    words = to_binary_array(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return words.cast(pa.large_string()), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def _expand_word_to_terms(word: str) -> list[str]:
    word = word.lower()
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _find_text_segments(
    texts: pa.Array, log_odds: dict[str, float]
) -> Iterator[tuple[str, int, list[Segment]]]:
    """Yield each text with its word count and maximal segments. Each word uses its highest term weight."""
    words, word_offsets = split_words(texts)
    words = words.dictionary_encode()
    lowercased = pa.array(
        map(str.lower, words.dictionary.to_numpy(zero_copy_only=False)), pa.string()
    )
    vocabulary = pa.array(list(log_odds), pa.string())
    weights = np.array([*log_odds.values(), 0.0])

    def lookup_weights(terms: pa.Array) -> np.ndarray:
        return weights[pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()]

    max_weights = lookup_weights(lowercased)
    lengths = pc.utf8_length(lowercased).to_numpy()
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercased, 0, length), "*", ""
        )
        max_weights = np.where(
            lengths >= length,
            np.maximum(max_weights, lookup_weights(stems)),
            max_weights,
        )
    scores = max_weights[words.indices.to_numpy()] - DRIFT
    for text, word_scores in zip(
        texts.to_pylist(), np.split(scores, word_offsets[1:-1])
    ):
        yield text, len(word_scores), find_maximal_segments(word_scores)


@cache
def _build_word_char_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters that match ``WORD_PATTERN``."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalnum(characters) | (characters == "_")


def _sample_labels(
    labels: DataFrame, per_class: int, doc_id: str
) -> tuple[DataFrame, float]:
    """Return up to ``per_class`` ``(id, toxic)`` rows per class and the log-odds correction for downsampling."""
    valid = labels.select(named(doc_id).alias("id"), col("toxic").cast("int"))
    valid = (
        valid.filter("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        valid.filter(col("toxic") == label).orderBy(xxhash64("id")).limit(per_class)
        for label in (0, 1)
    )
    class_weights = {
        label: max(count / per_class, 1)
        for label, count in valid.groupBy("toxic").count().collect()
    }
    return clean.union(toxic), log(class_weights.get(1, 1) / class_weights.get(0, 1))


def _build_training_examples(texts: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``(toxic, text)`` with at most one text per sampled label, removing near duplicates within each class."""
    labelled = texts.join(broadcast(sampled_labels), "id")
    # Near duplicates usually share their two smallest shingle hashes, while unrelated texts do not.
    fingerprint = struct(
        xxhash64("text").alias("hash"), sketch(col("text"), k=2).alias("family")
    )
    one_per_id = (
        labelled.withColumn("text", fingerprint)
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    deduped = one_per_id.groupBy("toxic", "text.family").agg(
        F.min(struct("text.hash", "id")).alias("first")
    )
    deduped = broadcast(materialize(deduped.select("toxic", "first.*")))
    return (
        texts.join(deduped, "id")
        .filter(xxhash64("text") == col("hash"))
        .select("toxic", "text")
        .distinct()
    )


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Split each batch by label and yield ``(label, texts)`` slices."""
    for batch in batches:
        for toxic in (0, 1):
            texts = batch["text"].filter(batch["toxic"].to_numpy() == toxic)
            yield from (
                (toxic, texts[start:stop]) for start, stop in slice_bounds(texts)
            )


def _aggregate_term_counts(examples: DataFrame) -> DataFrame:
    batch_counts = examples.select("toxic", "text").mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    return materialize(
        batch_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency, so that a single repetitive text cannot mark a word as toxic."""
    for toxic, texts in _split_by_label(batches):
        expand_word = cache(_expand_word_to_terms)
        doc_freqs = Counter()
        for text in texts.to_pylist():
            doc_freqs.update(
                set().union(*map(expand_word, set(WORD_PATTERN.findall(text))))
            )
        counts = np.fromiter(doc_freqs.values(), np.int64)
        columns = [
            pa.array(list(doc_freqs), pa.string()),
            counts * toxic,
            counts * (1 - toxic),
        ]
        yield pa.record_batch(columns, ["term", "toxic", "clean"])


def _build_lexicons(
    counts: DataFrame, unexplained_counts: DataFrame, size: int
) -> list[dict[str, float]]:
    """Build log-odds lexicons of terms above the drift: full, leave-one-clean-out and leave-one-toxic-out.

    ``unexplained_counts`` covers only the toxic examples in which the initial lexicon found no passage.
    """
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return [{}, {}, {}]
    unexplained_total = unexplained_counts.agg(F.sum("toxic")).first()[0] or toxic_total
    compute_weight = partial(
        _log_odds,
        *(total / (total + clean_total) for total in (toxic_total, unexplained_total)),
    )
    toxic = col("toxic")
    unexplained = col("unexplained")
    clean = col("clean")
    variants = [
        compute_weight(toxic, unexplained, clean),
        compute_weight(toxic, unexplained, greatest(clean - 1, lit(0))),
        compute_weight(toxic - 1, greatest(unexplained - 1, lit(0)), clean),
    ]
    joined = (
        counts.filter(toxic > 0)
        .join(
            unexplained_counts.select("term", toxic.alias("unexplained")),
            "term",
            "left",
        )
        .fillna(0)
    )
    term_weights = joined.select("term", array(*variants).alias("weights"))
    max_weight = array_max("weights")
    top_terms = (
        term_weights.filter(max_weight > DRIFT)
        .orderBy(max_weight.desc(), "term")
        .take(size)
    )
    return [
        {term: weights[variant] for term, weights in top_terms}
        for variant in range(len(variants))
    ]


def _log_odds(
    share: float,
    unexplained_share: float,
    toxic: Column,
    unexplained: Column,
    clean: Column,
) -> Column:
    """Return a term's posterior log-odds, discounted by the probability that the association is due to chance."""
    toxic_rate = toxic / share + PRIOR_COUNT
    clean_rate = clean / (1 - share) + PRIOR_COUNT
    max_llr = greatest(
        _log_likelihood_ratio(share, toxic, clean),
        _log_likelihood_ratio(unexplained_share, unexplained, clean),
    )
    return F.log(toxic_rate / clean_rate) / (1 + PRIOR_ODDS_AGAINST * F.exp(-max_llr))


def _log_likelihood_ratio(share: float, toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood ratio if the toxic fraction of a term's documents exceeds ``share``, otherwise 0."""
    log_likelihood_ratio = sum(
        when(
            count > 0, count * F.log(try_divide(count, (toxic + clean) * expected))
        ).otherwise(0.0)
        for count, expected in [(toxic, share), (clean, 1 - share)]
    )
    return when(toxic > (toxic + clean) * share, log_likelihood_ratio).otherwise(0.0)


def _collect_leave_one_out_scores(
    examples: DataFrame, lexicons: list[dict]
) -> list[Row]:
    schema = "toxic int, words bigint, scores array<double>"
    return sorted(
        examples.mapInArrow(partial(_score_leave_one_out, lexicons), schema).collect()
    )


def _fit_null_distribution(loo_scores: list[Row]) -> ExtremeValueDistribution:
    """Fit the exponential tail by maximum likelihood, with one segment of score 1 as a prior."""
    clean_scores = [1.0] + [
        score for row in loo_scores if not row.toxic for score in row.scores
    ]
    num_clean_words = 1 + sum(row.words for row in loo_scores if not row.toxic)
    return ExtremeValueDistribution(
        rate=len(clean_scores) / num_clean_words,
        decay=len(clean_scores) / sum(clean_scores),
    )


def _score_leave_one_out(
    lexicons: list[dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each example's segments with the leave-one-out lexicon for its class, excluding its own counts."""
    schema = pa.schema(
        {"toxic": pa.int32(), "words": pa.int64(), "scores": pa.list_(pa.float64())}
    )
    for toxic, texts in _split_by_label(batches):
        rows = [
            {
                "toxic": toxic,
                "words": num_words,
                "scores": [segment.score for segment in segments],
            }
            for _, num_words, segments in _find_text_segments(texts, lexicons[toxic])
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _fit_logistic_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its intercept and slope.

    A weak prior favours clean in the absence of evidence and keeps the coefficients finite under perfect separation.
    """
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior = np.array([-1.0, 1.0])
    weights, step = np.zeros(2), np.ones(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (np.logaddexp(0, logits) - toxic * logits).sum() + (
            (candidate - prior) ** 2
        ).sum() / 2

    while np.abs(step).max() > 1e-7:
        probabilities = _logistic(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (toxic - probabilities) + prior - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights.item(0), max(weights.item(1), 0.0)


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
