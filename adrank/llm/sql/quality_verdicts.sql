-- Exact quartiles of the signals, each then rounded to the value of its bucket.
WITH split AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS w
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(w) OVER (PARTITION BY doc_id, w) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
           length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len(words) < 50 OR 2 * coalesce(repeats.n_repeat_words, 0) > len(words) AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
), signals AS (
    SELECT doc_id, lang, source, unnest(range(4)) AS number,
           unnest(['word_length', 'symbols', 'dup_lines', 'repeats']) AS name,
           unnest([0.5, 0.01, 0.125, 0.125]) AS least_spread,
           unnest([word_chars / n_words, n_symbols / word_chars,
                   n_dup_lines / n_lines, n_repeat_words / n_words]) AS value
    FROM counted WHERE NOT base_failed
), pooled AS (
    SELECT *, CASE WHEN count(*) OVER kind >= 100 THEN quantile_disc(value, [0.25, 0.75]) OVER kind
                   WHEN count(*) OVER tongue >= 100
                   THEN quantile_disc(value, [0.25, 0.75]) OVER tongue
                   ELSE quantile_disc(value, [0.25, 0.75]) OVER corpus END AS quartiles
    FROM signals
    WINDOW kind AS (PARTITION BY name, lang, source), tongue AS (PARTITION BY name, lang),
           corpus AS (PARTITION BY name)
), outlying AS (
    SELECT doc_id, string_agg(name, ',' ORDER BY number) AS outliers
    FROM (SELECT *, [IF(x > 0, 0.995 * pow(1.005 / 0.995, ceil(log(1.005 / 0.995, x))), 0)
                     FOR x IN quartiles] AS q,
                 3 * greatest(q[2] - q[1], least_spread) AS reach
          FROM pooled)
    WHERE value > q[2] + reach OR (name = 'word_length' AND value < q[1] - reach)
    GROUP BY doc_id
)
SELECT counted.* EXCLUDE (lang, source, n_lines),
       NOT base_failed AND outlying.outliers IS NULL AS kept,
       coalesce(outlying.outliers, '') AS outliers
FROM counted LEFT JOIN outlying USING (doc_id)
