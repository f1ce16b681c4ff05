-- Current log lines holding 'error', once per matching token, with their sort key.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM log_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM log_lines l JOIN latest USING (file_name, loaded_at)),
t AS (SELECT line, string_split(rtrim(line, ' '), ' ') AS t FROM cur WHERE contains(line, 'error')),
hits AS (SELECT line, t, unnest(t) AS tok FROM t)
SELECT t[1] || ' ' || coalesce(t[3], '') AS sort_key, line FROM hits
WHERE contains(tok, 'error') ORDER BY sort_key
