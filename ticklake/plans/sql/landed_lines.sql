-- Every non-blank landed line.
WITH lines AS (
    SELECT file_path, line_no, landed_at, value FROM tick_lines WHERE regexp_matches(value, '\S')
)
SELECT value FROM lines
