SELECT owner_id, a.txn_id AS txn_id, a.posted_at AS posted_at, a.account AS account,
       a.amount AS amount,
       count(*) AS flagged_partners,
       first(b.txn_id ORDER BY elapsed, b.txn_id) AS partner_txn_id,
       first(b.account ORDER BY elapsed, b.txn_id) AS partner_account
FROM ${fitting_pairs}
WHERE a.internal_transfer IS NOT TRUE
GROUP BY ALL
HAVING bool_and(b.internal_transfer IS TRUE)
