-- County lines skipped by the mean-income job and why.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM county_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM county_lines l JOIN latest USING (file_name, loaded_at)),
t AS (SELECT file_name, "offset", line, len(string_split(line, ',')) AS n,
             regexp_replace(string_split(line, ',')[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS income
      FROM cur)
SELECT file_name, "offset", line, CASE WHEN n < 10 THEN 'short' ELSE 'bad_income' END AS reason
FROM t WHERE n < 10 OR NOT coalesce(regexp_full_match(income, '[+-]?[0-9]+')
                                    AND TRY_CAST(income AS BIGINT) IS NOT NULL, false)
