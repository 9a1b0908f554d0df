SELECT e.SR_Num, e.Account, e.Date_Time_of_Escalation, e.source_path, a.account_id, a.tier FROM escalations e LEFT JOIN accounts a ON a.account_name = e.Account
