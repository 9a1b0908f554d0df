WITH good AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v
  FROM ticket_messages WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), changes AS (
  SELECT topic, "partition", "offset", json_extract_string(v, '$.sr_num') AS sr_num, json_extract_string(v, '$.status') AS status,
         CAST(try_cast(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ) AS TIMESTAMP) AS event_at
  FROM good WHERE json_extract_string(v, '$.type') = 'status_change'
), starts AS (
  SELECT * FROM changes WHERE sr_num IS NOT NULL AND status IS NOT NULL AND event_at IS NOT NULL
  WINDOW o AS (PARTITION BY sr_num ORDER BY event_at, "offset", "partition", topic)
  QUALIFY lag(status) OVER o IS DISTINCT FROM status
)
SELECT sr_num, row_number() OVER o AS period, status, event_at AS valid_from, lead(event_at) OVER o AS valid_to
FROM starts WINDOW o AS (PARTITION BY sr_num ORDER BY event_at, "offset", "partition", topic)
