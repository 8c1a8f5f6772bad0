WITH paired AS (SELECT DISTINCT owner_id, a.txn_id, true AS has_partner FROM ${unflagged_pairs})
SELECT owner_id, txn_id,
       coalesce(has_partner, internal_transfer) AS internal_transfer,
       has_partner IS TRUE AS newly_flagged
FROM ledger_txns
LEFT JOIN paired USING (owner_id, txn_id)
