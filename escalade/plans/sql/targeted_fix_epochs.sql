SELECT SR_Num, Targeted_Fix, CAST(datediff('day', DATE '1970-01-01', CASE WHEN regexp_full_match(Targeted_Fix, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Targeted_Fix, '%d/%m/%Y') AS DATE) END) AS BIGINT) * 86400 AS fix_epoch, CASE WHEN regexp_full_match(Targeted_Fix, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Targeted_Fix, '%d/%m/%Y') AS DATE) END AS fix_date FROM escalations
