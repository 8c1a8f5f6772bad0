WITH covered AS (
    SELECT DISTINCT owner_id, account, date_trunc('month', posted_at) AS start FROM ledger_txns
), gaps AS (
    SELECT owner_id, account,
           strftime(lag(start) OVER in_order + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
           strftime(start - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
           (date_diff('month', lag(start) OVER in_order, start) - 1)::INT AS months_missing
    FROM covered
    WINDOW in_order AS (PARTITION BY owner_id, account ORDER BY start)
    QUALIFY months_missing > 0
)
SELECT g.*, count(l.txn_id) AS other_account_rows
FROM gaps g
LEFT JOIN ${ledger_rows} l
  ON l.owner_id = g.owner_id AND l.account <> g.account
 AND l.month BETWEEN first_missing AND last_missing
GROUP BY ALL
