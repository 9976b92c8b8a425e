-- Data lines occurring two or more times within one file version.
SELECT l.file_path, l.generation, l.line,
       CAST(COUNT(*) AS BIGINT) AS copies,
       MIN(l.line_no) AS first_line_no
FROM landed_lines AS l
LEFT JOIN (
    SELECT file_path, generation, regexp_replace(line, '^' || chr(65279), '') AS header
    FROM landed_lines
    WHERE line_no = 1
) AS h ON l.file_path = h.file_path AND l.generation = h.generation
WHERE l.line_no > 1
  AND trim(l.line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
  AND (h.header IS NULL OR l.line <> h.header)
GROUP BY l.file_path, l.generation, l.line
HAVING COUNT(*) >= 2
