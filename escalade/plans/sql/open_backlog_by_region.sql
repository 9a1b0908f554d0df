WITH latest AS (SELECT e.* FROM escalations e JOIN (SELECT SR_Num, max(Date_Time_of_Escalation) AS v FROM escalations WHERE SR_Num IS NOT NULL AND Date_Time_of_Escalation IS NOT NULL GROUP BY SR_Num) m ON e.SR_Num = m.SR_Num AND e.Date_Time_of_Escalation = m.v) SELECT Region, count(DISTINCT SR_Num) AS requests, count(DISTINCT CASE WHEN Status IS NULL OR Status <> 'Closed' THEN SR_Num END) AS open_requests FROM latest GROUP BY Region
