-- Text lines containing 'a'.
SELECT * FROM text_lines WHERE contains(value, 'a')
