"""DuckDB reference queries for the corpus jobs whose output can be expressed in plain SQL."""

DOCUMENT_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
windows AS (
    SELECT *, lead(word, 1) OVER in_order AS second, lead(word, 2) OVER in_order AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_covered
    FROM (SELECT *, third IS NOT NULL
                    AND count(*) OVER (PARTITION BY doc_id, word, second, third) > 1 AS repeats
          FROM windows)
),
word_counts AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(is_covered) AS repeated,
           count(*) FILTER (word = second) AS echoes,
           count_if(regexp_matches(word, '\pL')) AS lettered,
           count_if(regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}'))
               AS capitals
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0)::BIGINT AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND echoes <= 0.3 * n_words
           AND n_symbols <= 0.1 * n_words AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND lettered >= 0.7 * n_words AND 2 * capitals <= n_words
           AND len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')])
               <= 0.9 * len(lines)
           AND len([1 FOR line IN lines IF regexp_matches(line, '(\.{3}|…)\s*$')])
               <= 0.3 * len(lines)
           AS kept
FROM texts LEFT JOIN word_counts USING (doc_id)
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM pairs QUALIFY rank <= 20
"""

RULED_PAGE_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parts AS (
    SELECT page_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
           regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY length(rule_host || rule_path) DESC
"""
