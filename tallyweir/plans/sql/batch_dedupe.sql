SELECT s.owner_id, s.txn_id, row_id, batch_id, s.balance,
       count(*) OVER copies AS copies,
       l.txn_id IS NOT NULL AS already_stored
FROM ${staged_transactions} s
LEFT JOIN ledger_txns l ON l.owner_id = s.owner_id AND l.txn_id = s.txn_id
WINDOW copies AS (PARTITION BY s.owner_id, s.txn_id)
QUALIFY row_id = min(row_id) OVER copies
