import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sort_array

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.memos import make_corpus
from undertone.functions.stemming import (
    COMPOUND_SUFFIXES,
    DERIVED_SUFFIXES,
    FINAL_SUFFIXES,
    stem,
)
from undertone.functions.text import NOT_UNICODE_WORD, _iter_slices, normalize
from undertone.operators import analysis
from undertone.operators.analysis import Analyzer, english_stop_words, read_stop_words
from undertone.plans import text_sql

# Words from Porter's paper, each followed by its final stem.
STEMS = """
    caresses caress  ponies poni  ties ti  caress caress  cats cat  feed feed  agreed agre  plastered plaster
    bled bled  motoring motor  sing sing  conflated conflat  troubled troubl  sized size  hopping hop  tanned tan
    falling fall  hissing hiss  fizzed fizz  failing fail  filing file  happy happi  sky sky  relational relat
    conditional condit  rational ration  valenci valenc  hesitanci hesit  digitizer digit  conformabli conform
    radicalli radic  differentli differ  vileli vile  analogousli analog  vietnamization vietnam
    predication predic  operator oper  feudalism feudal  decisiveness decis  hopefulness hope  callousness callous
    formaliti formal  sensitiviti sensit  sensibiliti sensibl  triplicate triplic  formative form  formalize formal
    electriciti electr  electrical electr  hopeful hope  goodness good  revival reviv  allowance allow
    inference infer  airliner airlin  gyroscopic gyroscop  adjustable adjust  defensible defens  irritant irrit
    replacement replac  adjustment adjust  dependent depend  adoption adopt  homologou homolog  communism commun
    activate activ  angulariti angular  homologous homolog  effective effect  bowdlerize bowdler  probate probat
    rate rate  cease ceas  controll control  roll roll  generalizations gener  oscillators oscil
""".split()

WORD_FRAGMENTS = [
    *"aeiouyyblstwxz1-",
    "ed",
    "eed",
    "ing",
    "ies",
    *COMPOUND_SUFFIXES,
    *DERIVED_SUFFIXES,
    *FINAL_SUFFIXES,
]


def test_stemmer_matches_published_examples():
    assert [stem(word) for word in STEMS[::2]] == STEMS[1::2]


@pytest.mark.parametrize(
    "token, expected",
    [
        ("as", "as"),
        ("was", "wa"),
        ("archaeology", "archaeologi"),
        ("possibly", "possibli"),
        ("a11ed", "a1"),
    ],
)
def test_stemmer_handles_short_tokens_and_non_letters_and_omits_later_porter_rules(
    token, expected
):
    assert stem(token) == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_stemmer_matches_sql_regex_implementation(random):
    text = " ".join(
        "".join(random.choices(WORD_FRAGMENTS, k=random.randint(1, 6)))
        for _ in range(3000)
    )
    conn = duckdb.connect()
    conn.execute("CREATE TABLE stop_words(word VARCHAR)")
    ctes = text_sql.build_analysis_ctes("drawn", f"SELECT 1, '{text}'")
    expected = dict(
        conn.sql(f"WITH {ctes} SELECT token, term FROM drawn_stems").fetchall()
    )
    assert {token: stem(token) for token in text.split()} == expected


def test_normalization_and_tokenization(spark):
    cases = [
        ("Hello, World!", "hello world", ["hello", "world"]),
        (
            "state-of-the-art x^2 a_b -",
            "state-of-the-art x^2 a_b -",
            ["state-of-the-art", "x^2", "a_b", "-"],
        ),
        ("don't end.Start", "dont endstart", ["dont", "endstart"]),
        ("Café über K", "cafber ", ["cafber"]),
        (" a\x0bb\f\r\n\tc", " a\x0bb\f\r\n\tc", ["a", "b", "c"]),
        ("?!", "", []),
        (None, None, []),
    ]
    corpus = make_corpus(spark, {doc_id: case[0] for doc_id, case in enumerate(cases)})
    results = collect_sorted_rows(
        corpus.select(
            "doc_id",
            "text",
            normalize(col("text")),
            Analyzer(stop_words=()).tokens("text"),
        )
    )
    assert [row[1:] for row in results] == cases


def test_unicode_pattern_preserves_letters_of_all_scripts(spark):
    corpus = make_corpus(spark, {0: "Café, ΟΔΟΣ! 東京 \U0001d400x 🙂 ٣3"})
    tokens = Analyzer(stop_words=(), deleted=NOT_UNICODE_WORD).tokens("text")
    assert collect_sorted_rows(corpus.select(tokens)) == [
        (["café", "οδος", "東京", "\U0001d400x", "3"],)
    ]


def test_stop_words_are_filtered_after_stemming(spark):
    corpus = make_corpus(spark, {0: "This was the cats, cat", 1: None, 2: "the"})
    analyzer = Analyzer(english_stop_words())
    assert collect_sorted_rows(analyzer.analyze(corpus, "text", ["doc_id"])) == [
        (0, ["thi", "wa", "cat", "cat"]),
        (1, []),
        (2, []),
    ]
    assert collect_sorted_rows(analyzer.term_counts(corpus, "text", [])) == [
        ("cat", 2),
        ("thi", 1),
        ("wa", 1),
    ]


def test_stop_words_match_tokens_when_stemming_is_disabled(spark):
    corpus = make_corpus(spark, {0: "This was the cats"})
    analyzer = Analyzer(["was", "the"], stemming=False)
    assert collect_sorted_rows(analyzer.occurrences(corpus, "text", [])) == [
        (0, "this"),
        (1, "cats"),
    ]


def test_term_counts_plan_has_no_shuffle_and_one_arrow_eval(memos):
    plan = get_query_plan(
        Analyzer(stop_words=()).term_counts(memos, "text", ["doc_id"])
    )
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_read_stop_words_rejects_oversized_list(memos, monkeypatch):
    monkeypatch.setattr(analysis, "MOST_STOP_WORDS", 3)
    with pytest.raises(ValueError, match="at most 3"):
        read_stop_words(memos.select("text"))


def test_english_stop_words_are_removed_by_default(spark):
    assert collect_sorted_rows(
        Analyzer().analyze(make_corpus(spark, {0: "The cats of Rome"}), "text", [])
    ) == [(["cat", "rome"],)]


def test_batch_slicing_bounds_slice_size_and_preserves_results(spark, monkeypatch):
    texts = [
        None,
        "cats and ponies",
        "",
        "hopping " * 30,
        "cats",
        None,
        "falling cats falling",
        "sky",
    ] * 3
    corpus = make_corpus(spark, dict(enumerate(texts))).coalesce(1)
    analyzer = Analyzer(["and"])

    def analyze_corpus() -> list:
        return corpus.select(
            "doc_id", sort_array(analyzer.counts("text")), analyzer.stems("text")
        ).collect()

    baseline = analyze_corpus()
    monkeypatch.setattr("undertone.functions.text.SLICE_BYTES", 20)
    assert analyze_corpus() == baseline
    slices = [
        batch_slice.to_pylist()
        for batch_slice in _iter_slices([pa.array(texts)], pc.binary_length)
    ]
    assert [text for batch_slice in slices for text in batch_slice] == texts
    assert all(
        sum(len(text or "") for text in batch_slice[:-1]) < 20 for batch_slice in slices
    )
