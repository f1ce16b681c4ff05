-- Population per place over lines whose fifth tab field is a 64-bit integer, by place.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM population_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM population_lines l JOIN latest USING (file_name, loaded_at)),
f AS (SELECT string_split(line, chr(9)) AS f FROM cur)
SELECT f[1] AS place, sum(TRY_CAST(f[5] AS BIGINT)) AS total FROM f
WHERE regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
GROUP BY f[1] ORDER BY place COLLATE "C"
