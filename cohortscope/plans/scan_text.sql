-- Every line as stored.
SELECT value FROM text_lines
