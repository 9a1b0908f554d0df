SELECT SR_Num, max(Last_Activity_Date) AS max_text FROM escalations GROUP BY SR_Num
