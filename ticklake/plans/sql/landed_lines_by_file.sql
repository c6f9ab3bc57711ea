-- Every non-blank landed line with its file's name.
WITH lines AS (
    SELECT file_path, line_no, landed_at, value FROM tick_lines WHERE regexp_matches(value, '\S')
)
SELECT value, regexp_extract(file_path, '[^/]*$') AS file_name FROM lines
