WITH rows AS (
  SELECT SR_Num, Date_Time_of_Escalation AS t, nullif(regexp_extract(source_path, '/support\.escalation_report/(\d{8})/', 1), '') AS day
  FROM escalations WHERE SR_Num IS NOT NULL AND Date_Time_of_Escalation IS NOT NULL
), days AS (
  SELECT SR_Num, day, max(t) AS best FROM rows WHERE day IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, coalesce(best > max(best) OVER (PARTITION BY SR_Num ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS rose FROM days
), requests AS (
  SELECT SR_Num, max(best) AS best, min(day) AS first_day, max(day) FILTER (rose) AS changed_day, count_if(rose) AS changes FROM marked GROUP BY SR_Num
)
SELECT r.SR_Num, best AS Date_Time_of_Escalation, count(*) AS report_rows, first_day, changed_day, changes
FROM requests r JOIN rows ON rows.SR_Num = r.SR_Num AND t = best AND day IS NOT NULL GROUP BY ALL
