SELECT SR_Num, Last_Activity_Date, CASE WHEN regexp_full_match(split_part(Last_Activity_Date, ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(Last_Activity_Date, ' ', 1), '%m/%d/%Y') AS DATE) END AS activity_date FROM escalations
