SELECT SR_Num, Status, CASE WHEN Status = 'Closed' THEN 'Closed' ELSE 'Opened' END AS Report_Status FROM escalations
