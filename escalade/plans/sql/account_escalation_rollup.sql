WITH d AS (SELECT Account, SR_Num, CAST(CASE WHEN regexp_full_match(replace(Date_Time_of_Escalation, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') END AS DATE) AS escalation_date FROM escalations), g AS (SELECT Account, escalation_date, count(*) AS escalations, count(DISTINCT SR_Num) AS requests FROM d WHERE Account IS NOT NULL AND escalation_date IS NOT NULL GROUP BY 1, 2) SELECT g.Account, g.escalation_date, g.escalations, g.requests, a.account_id, a.region, a.tier FROM g LEFT JOIN accounts a ON a.account_name = g.Account
