SELECT SR_Num, Date_Time_of_Escalation, Status, source_path FROM escalations ORDER BY SR_Num DESC NULLS LAST, Date_Time_of_Escalation DESC NULLS LAST, source_path ASC LIMIT 20
