WITH RECURSIVE walk(start_id, cur, depth, path) AS (
    SELECT account_id, account_id, 0, [account_id] FROM accounts
    UNION ALL
    SELECT w.start_id, a.parent_account_id, w.depth + 1, list_append(w.path, a.parent_account_id)
    FROM walk w JOIN accounts a ON a.account_id = w.cur
    WHERE a.parent_account_id IS NOT NULL
      AND a.parent_account_id IN (SELECT account_id FROM accounts)
      AND NOT list_contains(w.path, a.parent_account_id)
),
last AS (SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start_id),
ended AS (
    SELECT l.*, (a.parent_account_id IS NULL OR a.parent_account_id NOT IN (SELECT account_id FROM accounts)) AS is_root
    FROM last l JOIN accounts a ON a.account_id = l.cur
)
SELECT start_id AS account_id, CASE WHEN is_root THEN cur END AS root_account_id,
       CAST(CASE WHEN is_root THEN depth END AS INTEGER) AS depth FROM ended
