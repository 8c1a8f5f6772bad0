WITH months AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(posted_at)),
                                           TIMESTAMP '2025-08-01', INTERVAL 1 MONTH)),
                    '%Y-%m') AS month
    FROM ledger_txns
)
SELECT owner_id, account, m.month, balance, posted_at AS stated_at, l.month < m.month AS carried
FROM months m
JOIN ${ledger_rows} l ON l.month <= m.month
WHERE balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner_id, account, m.month
                           ORDER BY posted_at DESC, txn_id DESC) = 1
