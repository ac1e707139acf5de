-- Per file: lines, blank lines, whitespace-separated words, longest line, last line number.
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t]*')) AS blank_lines,
       CAST(sum(len(list_filter(regexp_split_to_array(value, '[ \t]+'), lambda x: x <> ''))) AS BIGINT) AS words,
       CAST(max(length(value)) AS INTEGER) AS max_chars,
       max(line_no) AS last_line_no
FROM text_lines GROUP BY path
