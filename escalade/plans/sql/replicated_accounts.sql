SELECT account_id, account_name, CAST(s AS INTEGER) AS salt FROM accounts, range(10) t(s)
