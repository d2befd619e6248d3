-- The values of each non-empty line of the unbroken files. The header has record_no 0.
WITH texts AS (
    SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS body,
           regexp_extract_all(body, '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS tokens
    FROM landing_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM texts WHERE array_to_string(tokens, '') = body
), written AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no,
           regexp_extract(field, '(?s)^"((?:[^"]|"")*)"(.*)$', ['quoted', 'rest']) AS parts
    FROM tokens
), lines AS (
    SELECT file_id, line_no,
           list(if(prefix(field, '"'), replace(parts.quoted, '""', '"') || parts.rest, field)
                ORDER BY place) AS fields
    FROM written GROUP BY ALL HAVING count(*) > 1 OR max(field) <> ''
)
SELECT file_id, (row_number() OVER whole - 1)::int AS record_no, fields,
       first(fields) OVER whole AS header
FROM lines
WINDOW whole AS (PARTITION BY file_id ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY max(len(fields)) OVER whole = len(header)
