SELECT e.SR_Num, e.Date_Time_of_Escalation, e.source_path, n._id, n.Functional_Area, n.Root_Cause, n.Owner, n.Dev_Team_Info, n.Support_Team_Info FROM escalations e LEFT JOIN request_notes n ON n.SR_Num = e.SR_Num
