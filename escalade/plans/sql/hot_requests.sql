SELECT SR_Num, count(*) AS rows FROM escalations WHERE SR_Num IS NOT NULL GROUP BY SR_Num HAVING count(*) >= 2 ORDER BY rows DESC, SR_Num ASC LIMIT 20
