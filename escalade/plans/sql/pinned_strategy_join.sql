SELECT e.SR_Num, e.Account, e.source_path, a.account_id, a.region FROM escalations e JOIN accounts a ON a.account_name = e.Account
