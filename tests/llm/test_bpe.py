import json
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    load_reference_tokenizer,
    vocabulary_path,
)
from undertone.llm import batches, bpe, queries
from undertone.llm.merges import Merges
from undertone.llm.queries import ENCODING_VOCABULARY, PACKING_VOCABULARY
from undertone.llm.tokenizer import Tokenizer
from undertone.sources.tables import create_small_table

VOCABULARIES = [ENCODING_VOCABULARY, PACKING_VOCABULARY]
FRAGMENTS = [
    *" \n\t.,'<|>s1aZéÉ×ÿ\u00a0\u2003\u0301日",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
]

# A synthetic vocabulary over two symbols, with overlapping merges and some unreachable tokens.
TOY_PAIRS = [
    (0, 0),
    (0, 1),
    (1, 0),
    (2, 2),
    (0, 3),
    (2, 1),
    (3, 3),
    (1, 1),
    (4, 0),
    (2, 0),
    (9, 9),
]


@cache
def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer(vocabulary_path(name))


def encode_texts(name: str, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in load_tokenizer(name).encode(pa.array(texts, "string")).to_pylist()
    ]


def reference_merge(tokens: list[int]) -> list[int]:
    while candidates := [
        (TOY_PAIRS.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in TOY_PAIRS
    ]:
        merge_rank, pos = min(candidates)
        tokens = [*tokens[:pos], 2 + merge_rank, *tokens[pos + 2 :]]
    return tokens


def expand_token(token: int) -> list[int]:
    return (
        [token]
        if token < 2
        else [symbol for part in TOY_PAIRS[token - 2] for symbol in expand_token(part)]
    )


def test_pair_is_compatible_iff_its_text_encodes_to_same_pair():
    pairs = list(product(range(2 + len(TOY_PAIRS)), repeat=2))
    pairs = [
        pair
        for pair in pairs
        if all(reference_merge(expand_token(token)) == [token] for token in pair)
    ]
    expected = [
        reference_merge(expand_token(left) + expand_token(right)) == [left, right]
        for left, right in pairs
    ]
    assert Merges(2, TOY_PAIRS).compatible(*np.array(pairs).T).tolist() == expected


def test_encoding_matches_reference_merge_for_short_and_long_words():
    words = [
        list(word) for length in range(1, 10) for word in product([0, 1], repeat=length)
    ]
    words += np.random.default_rng(0).integers(2, size=(5, 200)).tolist() + [
        [0] * 256,
        [0] * 257,
    ]
    tokens, word_ids = Merges(2, TOY_PAIRS).encode(
        np.concatenate(words), batches.lengths_to_offsets(list(map(len, words)))
    )
    assert [tokens[word_ids == word].tolist() for word in range(len(words))] == list(
        map(reference_merge, words)
    )


def test_exact_merge_runs_only_for_words_that_fail_fast_path(monkeypatch):
    merges, merged_word_ids = Merges(2, TOY_PAIRS), []
    exact_merge = merges._merge_in_lockstep
    monkeypatch.setattr(
        merges,
        "_merge_in_lockstep",
        lambda *args: merged_word_ids.extend(args[1]) or exact_merge(*args),
    )
    merges.encode(np.array([0, 0, 0, 0, 1, 1, 1, 0, 1]), np.array([0, 6, 9]))
    assert set(merged_word_ids) == {1}


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=20,
    )
)
@example(
    texts=[text or "" for text in EDGE_CASE_TEXTS]
    + ["ends in spaces  ", "starts with a letter"]
)
def test_encode_matches_tokenizers_library(name, texts):
    assert encode_texts(name, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@settings(deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.integers(50_250, 50_260) | st.integers(0, 2**32 - 1)
    )
)
def test_decode_matches_tokenizers_library_for_arbitrary_ids(ids):
    expected = load_reference_tokenizer(ENCODING_VOCABULARY).decode(
        ids, skip_special_tokens=False
    )
    assert load_tokenizer(ENCODING_VOCABULARY).decode(
        pa.array([np.array(ids, "<u4").tobytes()])
    ) == [expected]


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    config = json.loads(vocabulary_path(ENCODING_VOCABULARY).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        Tokenizer(tmp_path / "changed.json")


def test_round_trip_handles_sliced_batches_duplicate_rows_and_column_name_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 16)
    rows = [(None, text, "old", 7) for text in EDGE_CASE_TEXTS * 2]
    documents_df = create_small_table(
        spark, rows, f"{DOCUMENTS_SCHEMA}, IDS string, `a.b` int"
    )
    encoded_df = bpe.encode(documents_df, load_tokenizer(ENCODING_VOCABULARY))
    decoded_df = bpe.decode(encoded_df, load_tokenizer(ENCODING_VOCABULARY))
    assert decoded_df.columns == [
        "doc_id",
        "a.b",
        "text",
    ] and "Exchange" not in get_query_plan(decoded_df)
    assert_rows_equal(
        decoded_df, [(None, 7, text or "") for text in EDGE_CASE_TEXTS * 2]
    )
    assert_rows_equal(
        encoded_df.select(bpe.ids_to_array("ids")),
        [
            (reference_token_ids(ENCODING_VOCABULARY, text),)
            for text in EDGE_CASE_TEXTS * 2
        ],
    )
    assert_rows_equal(
        bpe.decode(
            create_small_table(spark, [(None,)], "ids binary"),
            load_tokenizer(ENCODING_VOCABULARY),
        ),
        [("",)],
    )


def test_corpus_round_trip_digests_match_reference(spark, corpus, texts):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = np.array(reference_token_ids(ENCODING_VOCABULARY, text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, corpus),
        [compute_digests(doc_id, text or "") for doc_id, text in texts.items()],
    )
