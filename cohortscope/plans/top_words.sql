-- The twenty most frequent normalised words, ties kept.
WITH w AS (
    SELECT unnest(regexp_extract_all(lower(nfc_normalize(value)), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM text_lines
), c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word),
r AS (SELECT *, CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank FROM c)
SELECT word, cnt, rank FROM r WHERE rank <= 20
