SELECT account_id, account_name, parent_account_id, region, tier, is_strategic, created_at, contract_value, '0' AS ipValue, '' AS newcol FROM accounts
