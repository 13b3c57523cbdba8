-- Every run of up to three lines is listed; none is found by fingerprints.
WITH all_lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), worded AS (
    SELECT doc_id, number, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM all_lines WHERE len(words) > 0
), ahead AS (
    SELECT doc_id, number, list(words) OVER next AS lines, list(number) OVER next AS numbers
    FROM worded
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, numbers[:size] AS numbers
    FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS size FROM ahead)
    WHERE size = 3 OR len(flatten(lines[:size])) >= 50
    QUALIFY row_number() OVER (PARTITION BY lines[:size] ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS goes FROM later
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
           list(number ORDER BY number) FILTER (goes) AS removed_lines
    FROM all_lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
