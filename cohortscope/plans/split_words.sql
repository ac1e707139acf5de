-- Space-separated tokens of every line with their position.
WITH t AS (
    SELECT path, line_no,
           CASE WHEN value = '' OR rtrim(value, ' ') <> '' THEN string_split(rtrim(value, ' '), ' ')
                ELSE [] END AS toks
    FROM text_lines
)
SELECT path, line_no, CAST(r.i - 1 AS INTEGER) AS pos, toks[r.i] AS word
FROM t, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) r
