-- Occurrences of each token of the lines split at single spaces, trailing empty tokens dropped.
WITH t AS (
    SELECT CASE WHEN value = '' OR rtrim(value, ' ') <> '' THEN string_split(rtrim(value, ' '), ' ')
                ELSE [] END AS toks
    FROM text_lines
)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
