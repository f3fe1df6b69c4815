"""Independent DuckDB reference SQL that gives the expected results of the built-in queries."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), phrases AS (
    SELECT row_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM words WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), windows AS (
    SELECT row_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), repeats AS (
    SELECT row_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS covered FROM windows)
    GROUP BY row_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           string_split(text, chr(10)) AS lines,
           [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled,
           len(filled) - len(list_distinct(filled)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '[A-Z]')) AS capitals,
           len(regexp_extract_all(text, '[[:digit:][:punct:]]')) AS non_letters
    FROM texts LEFT JOIN repeats USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_dup_lines <= 0.5 * len(lines) AND n_symbols <= 0.1 * n_words
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND capitals <= 0.3 * word_chars AND non_letters <= 0.4 * word_chars AS kept
FROM measured
"""

BASE_LICENSE_PLACES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), places AS (
    SELECT row_id, place,
           CASE word || ' ' || lead(word) OVER onward
               WHEN 'apache license' THEN 'apache'
               WHEN 'cc by' THEN 'cc-by'
               WHEN 'mit license' THEN 'mit'
               WHEN 'gnu general' THEN if(
                   lead(word, 2) OVER onward = 'public' AND lead(word, 3) OVER onward = 'license',
                   'gpl', NULL)
           END AS label
    FROM words WINDOW onward AS (PARTITION BY row_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_id)
GROUP BY row_id, doc_id, n_words
"""

BENCHMARK_NEIGHBOURS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, NULL, item_id, text FROM benchmark
), counted AS (
    SELECT *, count(*) AS tf
    FROM (SELECT row_id, doc_id, item_id, unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT row_id, doc_id, term, tf,
           count(DISTINCT row_id) OVER () AS documents, sum(tf) OVER () AS all_terms,
           sum(tf) OVER (PARTITION BY row_id) AS own_terms, count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE row_id IS NOT NULL
), scored AS (
    SELECT item_id, row_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT * (1000000000 * tf
               // (1000 * tf + 8 * (10 + 90 * own_terms * documents // all_terms))
           ))::BIGINT AS score
    FROM postings JOIN (SELECT item_id, term FROM counted WHERE row_id IS NULL) USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

REPEATED_SUBSTRINGS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, hex(encode(coalesce(text, ''))) AS digits
    FROM documents
), bytes AS (
    SELECT row_id, coalesce(doc_id, 9223372036854775807) AS age,
           unnest(range(strlen(digits) // 2)) AS place,
           unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY row_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
), judged AS (
    SELECT row_id, place, byte,
           strlen(string) = 100 AND age > min(age) OVER (PARTITION BY string) AS is_repeat
    FROM strings
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (onward ROWS 49 PRECEDING) AS goes,
           bool_or(is_repeat) OVER (onward ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS last_went
    FROM judged WINDOW onward AS (PARTITION BY row_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (goes AND last_went IS NOT true) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
           AS kept_sha256
FROM (SELECT row_id, doc_id FROM texts) LEFT JOIN covered USING (row_id)
GROUP BY row_id, doc_id
"""

PAGE_CAPTURES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to,
       1 AS n_requests, 1 AS n_metadata
FROM compared
"""
