"""DuckDB SQL equivalents for the rule-based columns of the corpus queries."""

URL_RULE_MATCHES = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
located AS (
    SELECT page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url_parts,
        translate(url_parts['host'],
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        url_parts['path'] AS path
    FROM pages
)
SELECT page_id, page.host, page.path,
    arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM located AS page LEFT JOIN rules
    ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
GROUP BY ALL
"""

REPETITION_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(whole, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place, list(word)
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
),
repeated AS (FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
