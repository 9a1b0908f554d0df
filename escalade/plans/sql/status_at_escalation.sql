WITH changes AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition" AS p, "offset" AS o, json_extract_string(v, '$.sr_num') AS sr_num,
    json_extract_string(v, '$.status') AS status, CAST(try_cast(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ) AS TIMESTAMP) AS t
  FROM (SELECT *, decode(value) AS v FROM ticket_messages) WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_extract_string(v, '$.type') = 'status_change'
), e AS (
  SELECT row_number() OVER () AS id, SR_Num, source_path, try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') AS escalated_at FROM escalations
), found AS (
  SELECT id, arg_max((status, t), (t, o, p, topic)) AS s
  FROM e JOIN changes c ON c.sr_num = e.SR_Num AND t <= escalated_at WHERE status IS NOT NULL GROUP BY id
)
SELECT SR_Num, source_path, escalated_at, s[1] AS stream_status, s[2] AS status_since FROM e LEFT JOIN found USING (id)
