SELECT source_path, CAST(try_strptime(nullif(regexp_extract(source_path, '/support\.escalation_report/(\d{8})/', 1), ''), '%Y%m%d') AS DATE) AS export_day, try_strptime(nullif(regexp_extract(regexp_extract(source_path, '[^/]*$'), '(^|[^0-9])([0-9]{17})([^0-9]|$)', 2), ''), '%Y%m%d%H%M%S%g') AS file_time FROM (SELECT DISTINCT source_path FROM escalations)
