WITH rows AS (
  SELECT SR_Num, Date_Time_of_Escalation AS t, nullif(regexp_extract(source_path, '/support\.escalation_report/(\d{8})/', 1), '') AS day,
         CASE WHEN Status = 'Closed' THEN 'Closed' ELSE 'Opened' END AS Status, Priority, Severity, Group_Name, Account
  FROM escalations WHERE SR_Num IS NOT NULL AND Date_Time_of_Escalation IS NOT NULL
), days AS (SELECT DISTINCT SR_Num, day FROM rows WHERE day IS NOT NULL
), latest AS (
  SELECT d.SR_Num, d.day, max(t) AS t FROM days d JOIN rows r ON r.SR_Num = d.SR_Num AND r.day <= d.day GROUP BY ALL
), state AS (
  SELECT l.SR_Num, l.day, max(Status) AS Status, max(Priority) AS Priority, max(Severity) AS Severity, max(Group_Name) AS Group_Name, max(Account) AS Account
  FROM latest l JOIN rows r ON r.SR_Num = l.SR_Num AND r.t = l.t AND r.day <= l.day GROUP BY ALL
), cells AS (
  SELECT SR_Num, day, c AS column_name, CASE c WHEN 'Status' THEN Status WHEN 'Priority' THEN Priority WHEN 'Severity' THEN Severity WHEN 'Group_Name' THEN Group_Name ELSE Account END AS v
  FROM state, (VALUES ('Status'), ('Priority'), ('Severity'), ('Group_Name'), ('Account')) names(c)
)
SELECT SR_Num, day AS export_day, column_name, lag(v) OVER w AS old_value, v AS new_value FROM cells
WINDOW w AS (PARTITION BY SR_Num, column_name ORDER BY day)
QUALIFY lag(day) OVER w IS NOT NULL AND lag(v) OVER w IS DISTINCT FROM v
