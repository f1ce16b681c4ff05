-- Dividend changes against the previous dividend of the symbol.
WITH dlatest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM dividend_lines GROUP BY file_name),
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
divs AS (SELECT * FROM dclassified WHERE status = 'dividend')
, c AS (SELECT symbol, date, dividend - coalesce(lag(dividend) OVER (PARTITION BY symbol
            ORDER BY date COLLATE "C", loaded_at, "offset", file_name COLLATE "C"), 0.0) AS change FROM divs)
SELECT symbol, date, change, CASE WHEN change > 0 THEN 'pos' ELSE 'neg' END AS direction
FROM c WHERE abs(change) > 0.000001
