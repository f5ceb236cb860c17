"""DuckDB SQL for text analysis, including a regex-based Porter stemmer."""

from undertone.functions.stemming import (
    COMPOUND_SUFFIXES,
    DERIVED_SUFFIXES,
    FINAL_SUFFIXES,
)

WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def _normalize_sql(column: str) -> str:
    return rf"lower(regexp_replace({column}, '[^A-Za-z0-9_^\-{WHITESPACE_CHARS}]', '', 'g'))"


def _tokenize_sql(column: str) -> str:
    split_expr = f"regexp_split_to_array(coalesce({_normalize_sql(column)}, ''), '[{WHITESPACE_CHARS}]+')"
    return f"list_filter({split_expr}, lambda piece: piece <> '')"


def _replace_vowel_y_sql(column: str) -> str:
    """Build a SQL expression that replaces each "y" acting as a vowel with "a"."""
    return rf"regexp_replace({column}, '([^aeiou])y', '\1a', 'g')"


def _replace_suffix_sql(rules: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN '{suffix}' THEN '{replacement}'" for suffix, replacement in rules.items()
    )
    return f"CASE WHEN measure > 0 THEN base || CASE suffix {cases} END END"


# Each step pairs its suffixes with a SQL expression that rewrites matching words; null leaves the word unchanged.
_ENDS_CVC = "regexp_matches(voiced, '[^aeiou][aeiou][^aeiouwxy]$')"
_HAS_VOWEL = "regexp_matches(voiced, '[aeiou]')"
_STEMMER_STEPS = [
    (
        ["sses", "ies", "ss", "s"],
        "base || CASE suffix WHEN 'ies' THEN 'i' WHEN 's' THEN '' ELSE 'ss' END",
    ),
    (
        ["eed", "ed", "ing"],
        f"""CASE WHEN suffix = 'eed' THEN CASE WHEN measure > 0 THEN base || 'ee' END
                 WHEN NOT {_HAS_VOWEL} THEN NULL
                 WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
                 WHEN base[-1] = base[-2] AND regexp_matches(voiced, '[^aeioulsz]$') THEN base[:-2]
                 WHEN measure = 1 AND {_ENDS_CVC} THEN base || 'e'
                 ELSE base END""",
    ),
    (["y"], f"CASE WHEN {_HAS_VOWEL} THEN base || 'i' END"),
    (COMPOUND_SUFFIXES, _replace_suffix_sql(COMPOUND_SUFFIXES)),
    (DERIVED_SUFFIXES, _replace_suffix_sql(DERIVED_SUFFIXES)),
    (
        FINAL_SUFFIXES,
        "CASE WHEN measure > 1 AND (suffix <> 'ion' OR regexp_matches(base, '[st]$')) THEN base END",
    ),
    (
        ["e"],
        f"CASE WHEN measure > 1 OR (measure = 1 AND NOT {_ENDS_CVC}) THEN base END",
    ),
    (["l"], "CASE WHEN measure > 1 AND base LIKE '%l' THEN base END"),
]


def _stem_sql(tokens_table: str) -> str:
    query = f"SELECT DISTINCT token, token AS word FROM {tokens_table} WHERE length(token) > 2"
    for suffixes, rewrite_expr in _STEMMER_STEPS:
        pattern = f"'({'|'.join(suffixes)})$'"
        query = f"""
        SELECT token, coalesce(CASE WHEN suffix <> '' THEN {rewrite_expr} END, word) AS word
        FROM (SELECT token, word,
                     regexp_extract(word, {pattern}) AS suffix,
                     regexp_replace(word, {pattern}, '') AS base,
                     {_replace_vowel_y_sql("base")} AS voiced,
                     len(regexp_extract_all(voiced, '[aeiou][^aeiou]')) AS measure
              FROM ({query}))"""
    return query


def build_analysis_ctes(prefix: str, source_query: str) -> str:
    """Build the ``<prefix>_stems``, ``<prefix>_terms`` and ``<prefix>_counts`` CTEs from an (id, text) query."""
    return f"""
    {prefix}_tokens AS MATERIALIZED (
        SELECT id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
        FROM (SELECT id, {_tokenize_sql("text")} AS tokens FROM ({source_query}) texts(id, text))),
    {prefix}_stems AS MATERIALIZED (
        SELECT id, place, token, coalesce(word, token) AS term
        FROM {prefix}_tokens LEFT JOIN ({_stem_sql(f"{prefix}_tokens")}) USING (token)),
    {prefix}_terms AS (SELECT * FROM {prefix}_stems WHERE term NOT IN (SELECT word FROM stop_words)),
    {prefix}_counts AS MATERIALIZED (SELECT id, term, count(*) AS tf FROM {prefix}_terms GROUP BY id, term)"""


ARTICLE_ANALYSIS = build_analysis_ctes(
    "article", "SELECT doc_id, description FROM articles"
)

NORMALIZED_TEXTS = (
    f"SELECT doc_id, {_normalize_sql('description')} AS normalized FROM articles"
)

TOKEN_LISTS = f"""
SELECT doc_id, {_tokenize_sql("description")} AS tokens, CAST(len(tokens) AS INTEGER) AS token_count FROM articles"""

STEM_LISTS = f"""
WITH {ARTICLE_ANALYSIS}
SELECT doc_id, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS stems
FROM articles LEFT JOIN article_stems ON id = doc_id
GROUP BY doc_id"""

KEPT_AND_REMOVED_STEMS = f"""
WITH {ARTICLE_ANALYSIS}
SELECT doc_id,
       coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL AND word IS NULL), []) AS kept,
       coalesce(list(term ORDER BY place) FILTER (word IS NOT NULL), []) AS removed
FROM articles LEFT JOIN article_stems ON id = doc_id LEFT JOIN stop_words ON word = term
GROUP BY doc_id"""

TERM_LISTS = f"""
WITH {ARTICLE_ANALYSIS}
SELECT doc_id, title, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS terms
FROM articles LEFT JOIN article_terms ON id = doc_id
GROUP BY doc_id, title"""

TERM_OCCURRENCES = f"""
WITH {ARTICLE_ANALYSIS}
SELECT id AS doc_id, CAST(row_number() OVER (PARTITION BY id ORDER BY place) - 1 AS INTEGER) AS term_no, term
FROM article_terms"""
