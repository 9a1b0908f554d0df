WITH t AS (SELECT Account, CASE WHEN regexp_full_match(Days_Open, '[+-]?\d+(\.\d+)?') THEN CAST(Days_Open AS DOUBLE) END AS d FROM escalations) SELECT Account, count(*) AS escalations, sum(d) AS days_open_sum, max(d) AS days_open_max, avg(d) AS days_open_avg FROM t GROUP BY Account
