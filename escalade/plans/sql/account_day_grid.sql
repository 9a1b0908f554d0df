WITH names AS (SELECT DISTINCT account_name FROM accounts), days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)), c AS (SELECT Account, CAST(CASE WHEN regexp_full_match(replace(Date_Time_of_Escalation, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, count(*) AS n FROM escalations GROUP BY 1, 2) SELECT names.account_name, days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS escalations FROM names CROSS JOIN days LEFT JOIN c ON c.Account = names.account_name AND c.day = days.day
