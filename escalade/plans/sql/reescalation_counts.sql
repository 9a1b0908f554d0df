SELECT SR_Num, count(*) AS rows, count(DISTINCT Date_Time_of_Escalation) AS escalation_times, count(DISTINCT source_path) AS export_files FROM escalations WHERE SR_Num IS NOT NULL GROUP BY SR_Num
