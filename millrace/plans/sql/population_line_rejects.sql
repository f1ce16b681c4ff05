-- Population lines without a 64-bit population and why.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM population_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM population_lines l JOIN latest USING (file_name, loaded_at)),
f AS (SELECT file_name, "offset", line, string_split(line, chr(9)) AS f FROM cur)
SELECT file_name, "offset", line, CASE WHEN len(f) < 5 THEN 'short' ELSE 'bad_population' END AS reason
FROM f WHERE NOT coalesce(regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL, false)
