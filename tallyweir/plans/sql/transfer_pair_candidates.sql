SELECT owner_id,
       a.txn_id AS in_txn_id, b.txn_id AS out_txn_id,
       a.account AS in_account, b.account AS out_account,
       a.posted_at AS in_posted_at, b.posted_at AS out_posted_at,
       a.amount AS amount, elapsed / 86400e6 AS days_diff
FROM ${unflagged_pairs}
WHERE a.amount > 0 AND a.amount = -b.amount AND elapsed <= 3 * 86400e6
