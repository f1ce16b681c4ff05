-- Occurrences of every space-separated token of the current log lines.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM log_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM log_lines l JOIN latest USING (file_name, loaded_at)),
tok AS (SELECT unnest(string_split(line, ' ')) AS word FROM cur)
SELECT word, count(*) AS count FROM tok WHERE word <> '' GROUP BY word
