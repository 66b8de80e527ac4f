"""DuckDB reference queries for the exact deduplication jobs and the source audit, over the `documents` table.

The queries enumerate every window and term, so they only suit small samples. Tests compare job output against them.
"""

# Text is hex-encoded (two digits per byte) because DuckDB can't slice a string inside a multi-byte character.
TEXT_WITHOUT_REPEATED_STRINGS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(strlen(text), 0) AS n_bytes, hex(encode(text)) AS digits FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM texts
), windows AS (
    SELECT doc_id, place, md5_number(substring(digits, 2 * place + 1, 800)) AS content
    FROM (SELECT doc_id, digits, unnest(range(n_bytes - 399)) AS place FROM texts)
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), judged AS (
    SELECT bytes.*, coalesce(bytes.place - repeats.place < 400, false) AS removed
    FROM bytes ASOF LEFT JOIN repeats USING (doc_id, place)
), totals AS (
    SELECT
        doc_id,
        count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removed FROM judged)
    GROUP BY doc_id
), words AS (
    SELECT doc_id, len(listed) AS n_words, unnest(range(len(listed))) AS place, unnest(listed) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
), passages AS (
    SELECT doc_id, md5_number(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)
    QUALIFY place + 51 <= n_words
), recurring AS (
    SELECT doc_id FROM passages QUALIFY count(*) OVER (PARTITION BY content) > 1
)
SELECT
    doc_id,
    n_bytes,
    coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256,
    doc_id IN (SELECT doc_id FROM repeats UNION FROM recurring) AS has_repeat
FROM texts LEFT JOIN totals USING (doc_id)
"""

TEXT_WITHOUT_REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS listed FROM documents
), words AS (
    SELECT doc_id, len(listed) AS n_words, unnest(range(len(listed))) AS place, unnest(listed) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY place + 20 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), judged AS (
    SELECT words.*, coalesce(words.place - repeats.place < 20, false) AS removed
    FROM words ASOF LEFT JOIN repeats USING (doc_id, place)
), totals AS (
    SELECT
        doc_id,
        count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(listed) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (doc_id)
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), terms AS (
    SELECT * EXCLUDE text, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), kept AS (
    SELECT lang, term FROM terms GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), counts AS (
    SELECT lang, source, term, count(doc_id)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN kept USING (lang) LEFT JOIN terms USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts
), overall AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // sum(sum(n) + 5) OVER (PARTITION BY lang) AS q
    FROM counts
    GROUP BY lang, term
), pairs AS (
    SELECT lang, own.source, other.source AS item
    FROM (SELECT DISTINCT lang, source FROM texts) own JOIN (SELECT DISTINCT lang, source FROM texts) other USING (lang)
    WHERE own.source != other.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(sum(abs(p - q)), 0)::BIGINT AS value
    FROM pairs
    LEFT JOIN shares USING (lang, source)
    LEFT JOIN (SELECT lang, source AS item, term, p AS q FROM shares) USING (lang, item, term)
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""
