-- One (term, item_id) row per tag occurrence on the current tagged item lines.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM tag_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM tag_lines l JOIN latest USING (file_name, loaded_at)),
f AS (SELECT string_split(rtrim(line, ','), ',') AS f FROM cur)
SELECT unnest(f[2:]) AS term, f[1] AS item_id FROM f
