"""Reference SQL for testing the corpus queries that can be expressed in DuckDB."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text, true AS is_document FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text, false FROM benchmark
), split AS (
    SELECT doc_id, item, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)), lambda i: words[i:i + 9])) AS passage
    FROM split WHERE NOT is_document AND len(words) > 0
), probes AS (
    SELECT doc_id, size, unnest(range(1, len(words) + 1)) AS start,
           unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + size - 1]))
               AS passage
    FROM split, (SELECT DISTINCT len(passage) AS size FROM windows) WHERE is_document
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(passage))) AS word
    FROM probes JOIN windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE is_document
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOURCE_DIVERGENCES = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), occurrences AS (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences
    GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), counts AS (
    SELECT lang, source, term, lang_count, count(doc) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN occurrences USING (lang, source, term) GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 1) // sum(lang_count + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""

# DuckDB has no CRC-32, so the `held_out` flag for each `doc_id` is read from the `folds` table.
UNIGRAM_LIKELIHOODS = rf"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5)::DOUBLE / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
