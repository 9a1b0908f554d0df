WITH t AS (SELECT regexp_extract(source_path, '/support\.escalation_report/(\d{8})/', 1) AS export_day, datediff('day', CAST(CASE WHEN regexp_full_match(replace(Date_Time_of_Escalation, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') END AS DATE), CAST(try_strptime(nullif(regexp_extract(source_path, '/support\.escalation_report/(\d{8})/', 1), ''), '%Y%m%d') AS DATE)) AS lag FROM escalations) SELECT export_day, count(*) AS rows, count(lag) AS dated_rows, count(*) FILTER (WHERE lag > 1) AS late_rows, max(lag) AS max_lag_days FROM t GROUP BY export_day
