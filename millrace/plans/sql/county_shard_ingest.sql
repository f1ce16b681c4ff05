-- The landed county dataset: latest delivery of each shard, each line once.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM county_lines GROUP BY file_name)
SELECT DISTINCT l.file_name AS source_file, l."offset", l.line
FROM county_lines l JOIN latest USING (file_name, loaded_at)
