SELECT source_path, nullif(split_part(regexp_extract(regexp_replace(source_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '(^|/)([^/]*\.[^/]*)', 2), '.', 2), '') AS view_name FROM (SELECT DISTINCT source_path FROM escalations)
