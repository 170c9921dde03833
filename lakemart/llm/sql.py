"""DuckDB reference queries for the job outputs that SQL can express. Tests compare the jobs against them."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM payloads
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, keep_id = doc_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""

BASE_LICENSES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) || ' ' AS next_words
    FROM numbered),
phrases(phrase, label) AS (VALUES
    ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'), ('mit license', 'mit')),
places AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(next_words, phrase || ' '))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]) AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM split, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
         FROM passages JOIN windows USING (width, passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
