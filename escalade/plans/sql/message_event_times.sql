WITH v AS (SELECT topic, "partition", "offset", json_extract_string(CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END, '$.event_time') AS t FROM ticket_messages) SELECT topic, "partition", "offset", t AS event_time_text, CASE WHEN regexp_full_match(t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$') THEN try_strptime(regexp_extract(t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$', 1), '%Y-%m-%dT%H:%M:%S') + to_milliseconds(coalesce(try_cast(rpad(substr(regexp_extract(t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$', 2), 2), 3, '0') AS INTEGER), 0)) - to_minutes(CASE WHEN regexp_extract(t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$', 3) = 'Z' THEN 0 ELSE (CASE WHEN substr(regexp_extract(t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$', 3),1,1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$', 3),2,2) AS INTEGER) * 60 + CAST(substr(regexp_extract(t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$', 3),5,2) AS INTEGER)) END) END AS event_time FROM v
