WITH hits AS (SELECT DISTINCT owner_id, merchant, month_hits FROM ${merchant_month_stats})
SELECT owner_id, txn_id,
       coalesce(hits.month_hits, 0) AS month_hits,
       CASE WHEN hits.month_hits >= 2 THEN true ELSE recurring END AS recurring
FROM ledger_txns
LEFT JOIN hits USING (owner_id, merchant)
