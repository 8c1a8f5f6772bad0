SELECT owner_id, txn_id, merchant, posted_at,
       -lag(amount) OVER charges AS old_price,
       -amount AS new_price,
       (new_price - old_price)::DOUBLE / old_price AS change_ratio
FROM ledger_txns
WHERE fixed AND amount < 0 AND merchant <> ''
WINDOW charges AS (PARTITION BY owner_id, merchant ORDER BY posted_at, txn_id)
QUALIFY old_price <> new_price
    AND old_price = -lag(amount, 2) OVER charges
    AND old_price = -lag(amount, 3) OVER charges
