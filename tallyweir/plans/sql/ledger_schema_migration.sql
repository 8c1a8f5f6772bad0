WITH merged AS (
    SELECT *, 'current' AS origin FROM ledger_txns
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
                      try_cast(balance::VARCHAR AS DECIMAL(18, 2)) AS balance),
           'legacy' AS origin
    FROM legacy_txns ANTI JOIN ledger_txns USING (owner_id, txn_id)
)
SELECT owner_id, txn_id, posted_at, description_raw, merchant, amount, currency, account, method,
       balance, reference, category, subcategory, fixed, recurring, internal_transfer, source,
       imported_at, is_refund, origin
FROM merged
WHERE amount IS NOT NULL
