SELECT _id, Last_Modified, CASE WHEN regexp_full_match(Last_Modified, '\d{14}') THEN try_strptime(Last_Modified, '%Y%m%d%H%M%S') END AS modified_at FROM request_notes
