-- The ten best lines for each search by BM25, ties kept.
WITH searches AS (SELECT unnest(['bacuje bafe', 'Café']) AS search),
asked AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(nfc_normalize(search)), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM searches),
lines AS (SELECT path, line_no, value, regexp_extract_all(lower(nfc_normalize(value)), '[\p{L}\p{M}\p{Nd}]+') AS words FROM text_lines),
total AS (SELECT count(*) AS n_lines, sum(coalesce(len(words), 0)) / count(*) AS mean_length FROM lines),
found AS (
    SELECT path, line_no, value, len(words) AS length, w.word, len(list_filter(words, lambda x: x = w.word)) AS times
    FROM lines, (SELECT DISTINCT word FROM asked) w WHERE list_contains(words, w.word)
), holding AS (SELECT word, count(*) AS n FROM found GROUP BY word),
scored AS (
    SELECT search, path, line_no, value,
           round(sum(ln(1 + (n_lines - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
    FROM found JOIN holding USING (word) JOIN asked USING (word), total
    GROUP BY search, path, line_no, value
)
SELECT search, path, line_no, value, score, CAST(place AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY search ORDER BY score DESC) AS place FROM scored) WHERE place <= 10
