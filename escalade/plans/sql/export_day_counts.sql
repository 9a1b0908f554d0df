WITH s AS (SELECT regexp_extract(source_path, '/support\.escalation_report/(\d{8})/', 1) AS export_day, CASE WHEN regexp_replace(regexp_extract(source_path, '[^/]*$'), '\.avro$', '') LIKE '%\_XFR\_FINAL' ESCAPE '\' THEN '_XFR_FINAL' WHEN regexp_replace(regexp_extract(source_path, '[^/]*$'), '\.avro$', '') LIKE '%\_XFR' ESCAPE '\' THEN '_XFR' END AS suffix, source_path, SR_Num FROM escalations) SELECT export_day, suffix, count(DISTINCT source_path) AS files, count(*) AS rows, count(DISTINCT SR_Num) AS requests FROM s GROUP BY export_day, suffix
