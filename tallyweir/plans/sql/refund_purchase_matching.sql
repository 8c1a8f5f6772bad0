WITH shopped AS (
    SELECT *, regexp_replace(lower(merchant), '^(refund|return) ', '') AS shop
    FROM ledger_txns
    WHERE internal_transfer IS NOT TRUE AND shop <> ''
)
SELECT r.owner_id, r.txn_id, r.amount,
       p.txn_id AS purchase_txn_id, p.amount AS purchase_amount,
       r.amount = -p.amount AS full_refund
FROM shopped r
JOIN shopped p ON p.owner_id = r.owner_id AND p.shop = r.shop
WHERE r.amount > 0 AND -p.amount >= r.amount
  AND p.posted_at BETWEEN r.posted_at - INTERVAL 90 DAY AND r.posted_at
QUALIFY row_number() OVER (PARTITION BY r.owner_id, r.txn_id
                           ORDER BY full_refund DESC, p.posted_at DESC, p.txn_id) = 1
