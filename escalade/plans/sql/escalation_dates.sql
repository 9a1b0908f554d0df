SELECT SR_Num, source_path, CAST(CASE WHEN regexp_full_match(replace(Date_Time_of_Escalation, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') END AS DATE) AS escalation_date FROM escalations
