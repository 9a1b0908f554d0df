WITH good AS (
  SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v FROM ticket_messages WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), every AS (
  SELECT DISTINCT SR_Num AS sr_num, try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') AS t, 'export' AS source, 'escalation' AS kind, Status AS detail FROM escalations
  UNION ALL
  SELECT SR_Num, CASE WHEN regexp_full_match(Last_Modified, '\d{14}') THEN try_strptime(Last_Modified, '%Y%m%d%H%M%S') END, 'notes', 'document', Root_Cause FROM request_notes
  UNION ALL
  SELECT json_extract_string(v, '$.sr_num'), CAST(try_cast(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ) AS TIMESTAMP), 'stream', json_extract_string(v, '$.type'),
    coalesce(json_extract_string(v, '$.status'), json_extract_string(v, '$.group'), json_extract_string(v, '$.minutes'), json_extract_string(v, '$.severity')) FROM good
)
SELECT sr_num, rank() OVER (PARTITION BY sr_num ORDER BY t) AS position, t AS "at", source, kind, detail FROM every WHERE sr_num IS NOT NULL AND t IS NOT NULL
