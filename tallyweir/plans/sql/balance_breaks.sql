WITH numbered AS (
    SELECT *, count(balance) OVER earlier AS stretch,
           last(balance IGNORE NULLS) OVER earlier AS anchor_balance,
           last(CASE WHEN balance IS NOT NULL THEN txn_id END IGNORE NULLS) OVER earlier
               AS anchor_txn_id
    FROM ledger_txns
    WINDOW earlier AS (PARTITION BY owner_id, account ORDER BY posted_at, txn_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT owner_id, txn_id, account, posted_at, anchor_txn_id, balance,
       anchor_balance + sum(amount) OVER (PARTITION BY owner_id, account, stretch)
           AS expected_balance,
       balance - expected_balance AS difference
FROM numbered
QUALIFY difference <> 0
