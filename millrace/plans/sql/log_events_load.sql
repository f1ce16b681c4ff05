-- Log events with the lines of their stack traces.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM log_lines GROUP BY file_name),
cur AS (SELECT DISTINCT l.file_name, l."offset", l.line FROM log_lines l JOIN latest USING (file_name, loaded_at)),
parts AS (SELECT *, regexp_extract(line, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) ([^ ]+) ([^ \[]+)\[([0-9]+)\]: (.*)$',
                                   ['day', 'time', 'host', 'level', 'component', 'pid', 'message']) AS p FROM cur),
typed AS (SELECT *, try_strptime(p.day || ' ' || p.time, '%Y-%m-%d %H:%M:%S.%g') AS logged_at, TRY_CAST(p.pid AS BIGINT) AS pid FROM parts),
kinds AS (SELECT *, CASE WHEN logged_at IS NOT NULL AND pid IS NOT NULL THEN 'event' WHEN line IN ('', '--') THEN 'break' ELSE 'detail' END AS kind
          FROM typed),
grouped AS (SELECT *, count(*) FILTER (kind <> 'detail') OVER (PARTITION BY file_name ORDER BY "offset") AS g FROM kinds),
details AS (SELECT file_name, g, list(line ORDER BY "offset") AS detail FROM grouped WHERE kind = 'detail' GROUP BY ALL)
SELECT file_name, "offset", logged_at, p.host, p.level, p.component, pid, p.message, coalesce(detail, []) AS detail
FROM grouped LEFT JOIN details USING (file_name, g) WHERE kind = 'event'
