SELECT count(*) AS rows FROM escalations
