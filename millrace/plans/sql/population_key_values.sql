-- Population lines split at the first tab.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM population_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM population_lines l JOIN latest USING (file_name, loaded_at))
SELECT file_name, "offset",
       CASE WHEN strpos(line, chr(9)) = 0 THEN line ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS key,
       CASE WHEN strpos(line, chr(9)) = 0 THEN '' ELSE substr(line, strpos(line, chr(9)) + 1) END AS value
FROM cur
