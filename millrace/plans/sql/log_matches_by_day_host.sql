-- Tokens holding 'error' per (day, host) of the current log lines.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM log_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM log_lines l JOIN latest USING (file_name, loaded_at)),
t AS (SELECT string_split(rtrim(line, ' '), ' ') AS t FROM cur WHERE contains(line, 'error')),
hits AS (SELECT t, unnest(t) AS tok FROM t)
SELECT coalesce(t[1], '') AS day, coalesce(t[3], '') AS host, count(*) AS hits FROM hits
WHERE contains(tok, 'error') GROUP BY 1, 2
