WITH recent AS (SELECT * FROM ledger_txns WHERE posted_at >= '2025-08-08'),
listed AS (
    SELECT owner_id, txn_id, 'transfer' AS section,
           row_number() OVER (PARTITION BY owner_id ORDER BY posted_at DESC, txn_id) AS place
    FROM recent WHERE internal_transfer QUALIFY place <= 20
    UNION ALL BY NAME
    SELECT owner_id, txn_id, 'refund' AS section,
           row_number() OVER (PARTITION BY owner_id ORDER BY posted_at DESC, txn_id) AS place
    FROM recent WHERE is_refund QUALIFY place <= 10
    UNION ALL BY NAME
    SELECT owner_id, in_txn_id AS txn_id, 'pair' AS section,
           out_txn_id AS other_txn_id, out_account AS other_account, days_diff,
           row_number() OVER (PARTITION BY owner_id
                              ORDER BY days_diff, in_txn_id, out_txn_id) AS place
    FROM ${transfer_pair_candidates} QUALIFY place <= 10
)
SELECT owner_id, section, place::INT AS position, txn_id, posted_at, merchant, amount, account,
       source, description_raw, other_txn_id, other_account, days_diff
FROM listed
JOIN ledger_txns USING (owner_id, txn_id)
