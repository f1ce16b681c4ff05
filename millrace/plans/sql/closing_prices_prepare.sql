-- Closing prices of every valid bar.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM price_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
        FROM price_lines l JOIN latest USING (file_name, loaded_at)),
f AS (SELECT *, string_split(line, ',') AS f FROM cur),
t AS (SELECT file_name, "offset", loaded_at, line, len(f) AS n,
             f[1] AS exchange, f[2] AS symbol, f[3] AS date,
             CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS open,
             CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS high,
             CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS low,
             CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS close,
             CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS volume,
             CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[9] AS DOUBLE) END AS adj_close
      FROM f),
classified AS (
  SELECT *, CASE WHEN line = '' THEN 'blank'
                 WHEN exchange = 'exchange' THEN 'header'
                 WHEN n < 9 THEN 'short'
                 WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
                 WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                      OR volume IS NULL OR adj_close IS NULL THEN 'bad_number'
                 ELSE 'bar' END AS status
  FROM t),
bars AS (SELECT * FROM classified WHERE status = 'bar')
SELECT symbol, date, close FROM bars
