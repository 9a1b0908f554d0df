SELECT app_id, CASE WHEN regexp_full_match(regexp_extract(app_id, 'app-([^-]*)', 1), '\d{14}') THEN try_strptime(regexp_extract(app_id, 'app-([^-]*)', 1), '%Y%m%d%H%M%S') END AS started_at FROM (SELECT DISTINCT app_id FROM spark_event_lines)
