"""DuckDB reference queries for the line deduplication and URL filtering jobs, over the same tables."""

# Compares all lines of nearly equal length that share a prefix or suffix. DuckDB's built-in edit distance counts
# bytes, so a single edit is detected as a matching prefix and suffix around one character.
TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), firsts AS (
    SELECT line, length(line) AS size, min([doc_id, number]) AS place
    FROM lines WHERE regexp_matches(line, '[^\s\x0B\x85\pZ]') GROUP BY line
), keyed AS (
    SELECT *, unnest([left(line, longer // 2), right(line, longer // 2)]) AS half
    FROM (SELECT *, unnest([size, size + 1]) AS longer FROM firsts)
), near AS (
    SELECT greatest(a.place, b.place) AS place
    FROM keyed a JOIN keyed b USING (longer, half)
    WHERE a.size = longer AND a.line != b.line AND list_bool_or([
        left(a.line, spot - 1) = left(b.line, spot - 1) AND right(a.line, longer - spot) = right(b.line, longer - spot)
        FOR spot IN generate_series(1, longer)
    ])
), marked AS (
    SELECT lines.*, firsts.place IS NULL OR firsts.place = [doc_id, number] AND near.place IS NULL AS stays
    FROM lines LEFT JOIN firsts USING (line) LEFT JOIN (SELECT DISTINCT place FROM near) near USING (place)
)
SELECT doc_id,
       if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '')) AS text,
       count(line) AS n_lines,
       count(line) FILTER (NOT stays) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

# The longest matching rule for each page, and its verdict. Both are null when only an alias could match.
URL_RULE_MATCHES = """
WITH rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
