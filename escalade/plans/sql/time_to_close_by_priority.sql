WITH t AS (SELECT Priority, epoch(CASE WHEN regexp_full_match(replace(Closed, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Closed, '\', ''), '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(replace(SR_Created_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(SR_Created_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END) AS s FROM escalations) SELECT Priority, count(*) AS rows, avg(s / 3600.0) AS avg_hours, max(s / 3600.0) AS max_hours FROM t WHERE s IS NOT NULL GROUP BY Priority
