SELECT 'Closed' AS column_name, count(*) FILTER (WHERE Closed IS NULL) AS null_values, count(*) FILTER (WHERE Closed IS NOT NULL AND (CASE WHEN regexp_full_match(replace(Closed, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Closed, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS failed_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(replace(Closed, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Closed, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NOT NULL) AS parsed_values FROM escalations UNION ALL SELECT 'SAM_Approved_Date' AS column_name, count(*) FILTER (WHERE SAM_Approved_Date IS NULL) AS null_values, count(*) FILTER (WHERE SAM_Approved_Date IS NOT NULL AND (CASE WHEN regexp_full_match(replace(SAM_Approved_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(SAM_Approved_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS failed_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(replace(SAM_Approved_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(SAM_Approved_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NOT NULL) AS parsed_values FROM escalations UNION ALL SELECT 'Customer_Closed_Date' AS column_name, count(*) FILTER (WHERE Customer_Closed_Date IS NULL) AS null_values, count(*) FILTER (WHERE Customer_Closed_Date IS NOT NULL AND (CASE WHEN regexp_full_match(replace(Customer_Closed_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Customer_Closed_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS failed_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(replace(Customer_Closed_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Customer_Closed_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NOT NULL) AS parsed_values FROM escalations UNION ALL SELECT 'SR_Created_Date' AS column_name, count(*) FILTER (WHERE SR_Created_Date IS NULL) AS null_values, count(*) FILTER (WHERE SR_Created_Date IS NOT NULL AND (CASE WHEN regexp_full_match(replace(SR_Created_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(SR_Created_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS failed_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(replace(SR_Created_Date, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(SR_Created_Date, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NOT NULL) AS parsed_values FROM escalations UNION ALL SELECT 'Date_Time_of_Escalation' AS column_name, count(*) FILTER (WHERE Date_Time_of_Escalation IS NULL) AS null_values, count(*) FILTER (WHERE Date_Time_of_Escalation IS NOT NULL AND (CASE WHEN regexp_full_match(replace(Date_Time_of_Escalation, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS failed_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(replace(Date_Time_of_Escalation, '\', ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(replace(Date_Time_of_Escalation, '\', ''), '%Y-%m-%d %H:%M:%S') END) IS NOT NULL) AS parsed_values FROM escalations UNION ALL SELECT 'Last_Activity_Date' AS column_name, count(*) FILTER (WHERE Last_Activity_Date IS NULL) AS null_values, count(*) FILTER (WHERE Last_Activity_Date IS NOT NULL AND (CASE WHEN regexp_full_match(split_part(Last_Activity_Date, ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(Last_Activity_Date, ' ', 1), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(split_part(Last_Activity_Date, ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(Last_Activity_Date, ' ', 1), '%m/%d/%Y') AS DATE) END) IS NOT NULL) AS parsed_values FROM escalations UNION ALL SELECT 'Targeted_Fix' AS column_name, count(*) FILTER (WHERE Targeted_Fix IS NULL) AS null_values, count(*) FILTER (WHERE Targeted_Fix IS NOT NULL AND (CASE WHEN regexp_full_match(Targeted_Fix, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Targeted_Fix, '%d/%m/%Y') AS DATE) END) IS NULL) AS failed_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Targeted_Fix, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Targeted_Fix, '%d/%m/%Y') AS DATE) END) IS NOT NULL) AS parsed_values FROM escalations
