-- Current log lines per (day, level): tokens 0 and 3 of the single-space split.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM log_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM log_lines l JOIN latest USING (file_name, loaded_at)),
t AS (SELECT string_split(rtrim(line, ' '), ' ') AS t, rtrim(line, ' ') = '' AS empty FROM cur)
SELECT t[1] AS day, t[4] AS level, count(*) AS lines FROM t
WHERE NOT empty AND len(t) >= 4 GROUP BY t[1], t[4]
