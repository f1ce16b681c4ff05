-- Each share's growth per calendar year, from the last bar before the year to its own last bar.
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
, ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                          ORDER BY loaded_at DESC, "offset" DESC, file_name COLLATE "C" DESC) AS r
             FROM bars),
keyed AS (SELECT symbol, date, close FROM ranked WHERE r = 1),
dlatest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM dividend_lines GROUP BY file_name),
dcur AS (SELECT DISTINCT l.file_name, l."offset", l.line, l.loaded_at
         FROM dividend_lines l JOIN dlatest USING (file_name, loaded_at)),
draw AS (SELECT *, regexp_extract_all(',' || line, ',((?:[^\\,]|\\.?)*)', 1) AS raw FROM dcur),
dpos AS (SELECT *, coalesce(list_position(list_reverse(list_transform(raw, lambda x: x <> '')), true), 0) AS pos FROM draw),
dsplit AS (SELECT *, CASE WHEN pos = 0 THEN []::VARCHAR[] ELSE raw[1:len(raw) - pos + 1] END AS f FROM dpos),
dclassified AS (
  SELECT file_name, "offset", loaded_at, line, f[1] AS exchange, f[2] AS symbol, f[3] AS date,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS dividend,
         CASE WHEN f[1] = 'exchange' THEN 'header' WHEN len(f) < 4 THEN 'short'
              WHEN NOT coalesce(regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'bad_dividend'
              ELSE 'dividend' END AS status
  FROM dsplit),
divs AS (SELECT * FROM dclassified WHERE status = 'dividend'),
paid AS (SELECT symbol, date, dividend FROM (
           SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC, "offset" DESC, file_name COLLATE "C" DESC) AS r
           FROM divs WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
         WHERE r = 1),
years AS (SELECT symbol, CAST(date[1:4] AS INTEGER) AS year, max(date) AS end_date, arg_max(close, date) AS end_close,
                 min(date) AS first_date, arg_min(close, date) AS first_close
          FROM keyed GROUP BY ALL),
spans AS (SELECT symbol, year, end_date, end_close,
                 coalesce(lag(end_date) OVER w, first_date) AS start_date, coalesce(lag(end_close) OVER w, first_close) AS start_close
          FROM years WINDOW w AS (PARTITION BY symbol ORDER BY year)),
summed AS (SELECT s.*, coalesce((SELECT sum(dividend) FROM paid p
                                 WHERE p.symbol = s.symbol AND p.date > s.start_date AND p.date <= s.end_date), 0) AS dividends
           FROM spans s)
SELECT symbol, year, start_date, end_date, start_close, end_close, dividends,
       CASE WHEN start_close <> 0 THEN (end_close + dividends) / start_close END AS growth
FROM summed
