-- Lines containing 'a' and lines containing 'b'.
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS lines FROM text_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(value, 'b')) FROM text_lines
