-- Logged errors by component and message pattern.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM log_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line FROM log_lines l JOIN latest USING (file_name, loaded_at)),
parts AS (SELECT *, regexp_extract(line, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) ([^ ]+) ([^ \[]+)\[([0-9]+)\]: (.*)$',
                                   ['day', 'time', 'host', 'level', 'component', 'pid', 'message']) AS p FROM cur),
typed AS (SELECT *, try_strptime(p.day || ' ' || p.time, '%Y-%m-%d %H:%M:%S.%g') AS logged_at, TRY_CAST(p.pid AS BIGINT) AS pid FROM parts),
kinds AS (SELECT *, CASE WHEN logged_at IS NOT NULL AND pid IS NOT NULL THEN 'event' WHEN line IN ('', '--') THEN 'break' ELSE 'detail' END AS kind
          FROM typed),
errors AS (SELECT *, p.component AS component, p.host AS host,
                  regexp_replace(p.message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
           FROM kinds WHERE kind = 'event' AND p.level = 'ERROR'),
placed AS (SELECT *, row_number() OVER (PARTITION BY component, pattern ORDER BY logged_at, file_name COLLATE "C", "offset") AS r FROM errors)
SELECT component, pattern, count(*) AS events, count(DISTINCT host) AS hosts, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
       max(file_name) FILTER (r = 1) AS file_name, max("offset") FILTER (r = 1) AS "offset"
FROM placed GROUP BY component, pattern
