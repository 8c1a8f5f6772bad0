SELECT owner_id, txn_id, month,
       CASE WHEN in_refund_category THEN 'refund' ELSE 'other' END AS side,
       row_number() OVER (PARTITION BY owner_id, month, in_refund_category
                          ORDER BY posted_at DESC, txn_id) AS position,
       posted_at, merchant, amount, category, source
FROM ${ledger_rows}
WHERE is_real AND amount BETWEEN 0 AND 10000
