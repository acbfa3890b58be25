"""Brute-force DuckDB reference queries for testing URL classification and near-duplicate grouping."""

from string import ascii_lowercase, ascii_uppercase

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    urls AS (
        SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT urls.*, longest.rule, coalesce(longest.verdict, 'allow') AS verdict
    FROM urls LEFT JOIN LATERAL (
        SELECT rules.host || rules.path AS rule, verdict FROM rules
        WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
        ORDER BY length(rules.host || rules.path) DESC LIMIT 1) longest ON true
"""

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(translate(text, {_TO_LOWER}), '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM texts)
        WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reach.doc_id, partner FROM reach JOIN links ON reached = links.doc_id)
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
           min(reached) AS component_id
    FROM reach GROUP BY doc_id
"""
