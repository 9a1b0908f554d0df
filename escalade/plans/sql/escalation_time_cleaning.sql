SELECT SR_Num, source_path, strftime(CASE WHEN regexp_full_match(replace(Closed, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Closed, '\', ''), '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS Closed, strftime(CASE WHEN regexp_full_match(replace(SAM_Approved_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(SAM_Approved_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS SAM_Approved_Date, strftime(CASE WHEN regexp_full_match(replace(Last_Activity_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Last_Activity_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS Last_Activity_Date, strftime(CASE WHEN regexp_full_match(replace(Customer_Closed_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Customer_Closed_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS Customer_Closed_Date, strftime(CASE WHEN regexp_full_match(replace(SR_Created_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(SR_Created_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS SR_Created_Date, strftime(CASE WHEN regexp_full_match(replace(Date_Time_of_Escalation, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS Date_Time_of_Escalation FROM escalations
