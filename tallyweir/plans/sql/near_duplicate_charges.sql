SELECT owner_id, txn_id, lag(txn_id) OVER alike AS earlier_txn_id, account, merchant, amount,
       (epoch_us(posted_at) - epoch_us(lag(posted_at) OVER alike)) / 3600e6 AS hours_apart
FROM ledger_txns
WHERE amount < 0 AND internal_transfer IS NOT TRUE AND merchant <> ''
WINDOW alike AS (PARTITION BY owner_id, account, amount, lower(merchant) ORDER BY posted_at, txn_id)
QUALIFY hours_apart <= 72
