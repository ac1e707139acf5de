-- Occurrences and lines of each NFC, lower-cased word (runs of letters, marks and digits).
WITH w AS (
    SELECT path, line_no,
           unnest(regexp_extract_all(lower(nfc_normalize(value)), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM text_lines
), pl AS (SELECT path, line_no, word, count(*) AS n FROM w GROUP BY path, line_no, word)
SELECT word, CAST(sum(n) AS BIGINT) AS cnt, count(*) AS lines FROM pl GROUP BY word
