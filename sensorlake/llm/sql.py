"""DuckDB reference queries for the parts of the ``jobs`` results that plain SQL can express."""

_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_SPLIT = rf"""split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents)"""

KEY_PHRASE_POSITIONS = f"""
WITH {_SPLIT},
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, '') AS run
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
found AS (
    SELECT doc_id, place, label
    FROM ahead JOIN (
        VALUES ('cc by ', 'cc-by'), ('general public license ', 'gpl'),
               ('all rights reserved ', 'reserved')) phrases(phrase, label)
    ON starts_with(run, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

SOURCE_SIZES = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, text, source FROM documents)
"""

LONGEST_SITE_RULES = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
) rules(site, prefix) ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

BM25_TOP_TEN = f"""
WITH {_SPLIT},
corpus AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_length FROM split),
postings AS (
    SELECT doc_id, term, length, count(*)::DOUBLE AS f
    FROM (SELECT doc_id, unnest(words) AS term, len(words) AS length FROM split) GROUP BY ALL),
rarities AS (
    SELECT term, ln(1 + (any_value(n_docs) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity
    FROM postings, corpus GROUP BY term),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, round(sum(
        q.f * rarity * d.f * 2.2 / (d.f + 1.2 * (0.25 + 0.75 * d.length / mean_length))
    ), 7) AS score
    FROM postings q JOIN postings d USING (term) JOIN rarities USING (term), corpus
    WHERE q.doc_id % 50 = 0 GROUP BY ALL)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""
