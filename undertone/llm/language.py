"""Language identification by cross-parsing (Ziv and Merhav 1993).

Each language has a suffix automaton built from labelled reference text. A document is split into the longest phrases
that occur in the reference; the closer the language, the fewer phrases are needed. Each phrase costs the logarithm of
the reference length, to avoid favouring languages with more labelled text. Phrases are counted per chunk and each
chunk's penalty is capped, so a mixed-language document is assigned its majority language.
"""

import re
from dataclasses import dataclass
from itertools import chain, compress, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    xxhash64,
)

from undertone.llm.automata import SuffixAutomaton
from undertone.llm.batches import get_bytes_and_offsets, with_summary_columns
from undertone.llm.columns import named, text_or_empty
from undertone.sources.scratch import materialize
from undertone.sources.tables import create_small_table

UNDETERMINED = "und"
LETTER = r"\p{L}"

PASSAGE_CHARS = 256
PASSAGES = 400

# Oversampling margin, so that even a tiny sample does not come out empty by chance.
EXTRA_SAMPLES = 30

SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|\n")

# A sentence is mislabelled if another language parses it at less than this fraction of the labelled language's cost.
MISLABEL_RATIO = 0.75

# Input with more distinct labels than this is rejected, since the labels cannot be languages.
MAX_LANGUAGES = 500

# At this many phrases per byte, matches are mostly single letters, so the text is in no known language.
FOREIGN_PHRASE_RATE = 0.6

# Per chunk, cap each language's cost at this many phrases per character above the best language's cost.
# Otherwise a short quotation with letters that the main language lacks would dominate the score.
CHUNK_BYTES = 64
MAX_EXTRA_PHRASE_RATE = 0.2

# Separator bytes that never occur in UTF-8, so phrases cannot span text or passage boundaries.
TEXT_BREAK, PASSAGE_BREAK = 0xFF, 0xFE

# The top two bits of a UTF-8 continuation byte.
UTF8_CONTINUATION = 0x80

# ASCII digits, punctuation and whitespace carry little language signal, so they all map to a space.
BYTE_TRANSLATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, score and bits per byte of each text."""
        zero_scores = np.zeros(len(texts))
        if not self.automata:
            return (
                np.full(len(texts), UNDETERMINED),
                zero_scores,
                np.ma.masked_all(len(texts)),
            )
        data, starts = _normalize_to_bytes(texts, TEXT_BREAK)
        sizes = np.diff(starts, append=len(data)) - 1
        chunk_starts, first_chunk_idx = _chunk_offsets(starts, sizes)
        chunk_costs = np.array(
            [
                _count_phrases(automaton, data, chunk_starts)
                for automaton in self.automata.values()
            ]
        )
        phrase_bits = np.log2(
            [[automaton.length] for automaton in self.automata.values()]
        )
        chunk_costs = chunk_costs * (phrase_bits / phrase_bits.max())
        char_counts = _count_per_segment(
            chunk_starts, (data & 0xC0) != UTF8_CONTINUATION
        )
        cost_caps = chunk_costs.min(axis=0) + MAX_EXTRA_PHRASE_RATE * char_counts
        text_costs = np.add.reduceat(
            np.minimum(chunk_costs, cost_caps), first_chunk_idx, axis=1
        )

        min_costs = text_costs.min(axis=0)
        candidate_costs = np.vstack([text_costs, FOREIGN_PHRASE_RATE * sizes])
        scores = np.exp(-np.logaddexp.reduce(min_costs - candidate_costs))
        predictions = np.array(list(self.automata))[text_costs.argmin(axis=0)]
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        entropy = np.ma.array(min_costs * phrase_bits.max() / sizes, mask=~has_letter)
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, scores, zero_scores),
            entropy,
        )


def fit_languages(
    labelled: DataFrame,
    max_passages: int = PASSAGES,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model covering every non-null ``lang`` that has a text containing a letter.

    The model is fitted on a hash-based sample of at most ``max_passages`` distinct passages of ``PASSAGE_CHARS``
    characters per language. Duplicate texts therefore count once, and row order does not matter. Sentences that
    clearly belong to another of the languages, such as quotations, footers and mislabelled text, are excluded.
    """
    df = labelled.select(
        named(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    texts = _sample_per_language(
        df.filter(isnotnull("lang") & col("text").rlike(LETTER)), max_passages
    )
    passage = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    ).alias("text")
    passages = materialize(
        texts.select("lang", passage).filter(col("text").rlike(LETTER)).distinct()
    )
    sample = _sample_per_language(passages, 2 * max_passages).select(
        "lang", "draw", "text"
    )

    sentences = {}
    for language, group in groupby(sorted(sample.collect()), key=lambda row: row.lang):
        candidates = chain.from_iterable(
            SENTENCE_BREAK.split(row.text) for row in islice(group, max_passages)
        )
        sentences[language] = list(dict.fromkeys(filter(None, candidates)))
    return LanguageModel(
        {
            language: _build_automaton(group)
            for language, group in _drop_mislabelled(sentences).items()
        }
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from each row's full text without a shuffle.

    ``score`` is a softmax over all languages plus an unknown-language baseline, each weighted by ``exp(-phrases)``.
    Ties are broken alphabetically. Null texts, texts without a letter, and all texts under an empty model get
    ``und``, score 0 and null ``bits_per_byte``.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_summary_columns(documents, text_or_empty(text), model.predict, schema)


def is_identified(min_score: float = 0.5) -> Column:
    """Return a predicate for ``identify_languages`` rows with a known language scoring at least ``min_score``."""
    return (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)


def _sample_per_language(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` distinct texts per language, keeping rows with the lowest ``draw`` (a hash in [0, 1]).

    Only a small sketch per task and language is shuffled, so a language's rows are never moved to one partition.
    """
    counts = (
        df.groupBy("lang").agg(approx_count_distinct("text")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} distinct language labels"
        )
    counts = broadcast(
        create_small_table(df.sparkSession, counts, "lang string, texts bigint")
    )
    hashed = df.join(counts, "lang").withColumn(
        "draw", xxhash64("text", lit(size)) / 2.0**64 + 0.5
    )
    return hashed.filter(col("draw") * col("texts") <= size + EXTRA_SAMPLES)


def _drop_mislabelled(sentences: dict[str, list[str]]) -> dict[str, list[str]]:
    """Drop sentences that another language parses far better, using two-fold cross-validation.

    A reference matches its own sentences in one phrase, so an English footer in the Spanish reference would cause
    short English documents with that footer to be classified as Spanish. A language that would lose at least half
    of its sentences is left unfiltered: it has too little text to evaluate, or is too similar to another language.
    """
    folds = [
        (group[: len(group) // 2], group[len(group) // 2 :])
        for group in sentences.values()
    ]
    valid_masks = [[] for _ in folds]
    for test_fold, train_fold in [(0, 1), (1, 0)]:
        labels = np.repeat(
            np.arange(len(folds)), [len(pair[test_fold]) for pair in folds]
        )
        if not labels.size:
            continue
        data, starts = _normalize_to_bytes(
            pa.array([text for pair in folds for text in pair[test_fold]]), TEXT_BREAK
        )
        label_bits = np.zeros(len(labels))
        min_bits = np.full(len(labels), np.inf)
        for label, pair in enumerate(folds):
            if pair[train_fold]:
                automaton = _build_automaton(pair[train_fold])
                bits = _count_phrases(automaton, data, starts) * np.log2(
                    automaton.length
                )
                label_bits = np.where(labels == label, bits, label_bits)
                min_bits = np.minimum(min_bits, bits)
        for label, mask in enumerate(valid_masks):
            mask.extend((min_bits >= MISLABEL_RATIO * label_bits)[labels == label])
    return {
        language: list(compress(group, mask)) if 2 * sum(mask) > len(group) else group
        for (language, group), mask in zip(sentences.items(), valid_masks)
    }


def _build_automaton(sentences: list[str]) -> SuffixAutomaton:
    return SuffixAutomaton(
        _normalize_to_bytes(pa.array(sentences), PASSAGE_BREAK)[0].tobytes()
    )


def _normalize_to_bytes(
    texts: pa.Array, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte array of normalized texts and the offset of each separator.

    Each text becomes ``separator`` followed by its lowercased words, surrounded by single spaces.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    translated = np.append(BYTE_TRANSLATION_TABLE[data], np.uint8(ord(" ")))
    delimited = np.insert(
        translated,
        np.repeat(offsets[:-1], 3),
        np.tile([ord(" "), separator, ord(" ")], len(texts)),
    )
    non_space = delimited != ord(" ")
    normalized = delimited[1:][non_space[1:] | non_space[:-1]]
    return normalized, np.flatnonzero(normalized == separator)


def _chunk_offsets(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunk start offsets and the index of each text's first chunk. Every text has at least one chunk."""
    counts = np.maximum(sizes // CHUNK_BYTES, 1)
    first_idx = np.cumsum(counts) - counts
    return (
        np.repeat(starts - first_idx * CHUNK_BYTES, counts)
        + np.arange(counts.sum()) * CHUNK_BYTES,
        first_idx,
    )


def _count_phrases(
    automaton: SuffixAutomaton, data: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    return _count_per_segment(
        starts, automaton.phrase_starts(data) & (data != TEXT_BREAK)
    )


def _count_per_segment(starts: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mask, starts, dtype=np.int32)
