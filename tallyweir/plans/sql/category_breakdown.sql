SELECT owner_id, month, category,
       sum(amount) AS total, count(*) AS n, bool_or(in_refund_category) AS refund_group
FROM ${ledger_rows}
WHERE is_real
GROUP BY ALL
