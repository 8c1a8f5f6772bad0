SELECT owner_id, month, merchant,
       sum(amount) AS total, count(*) AS n, bool_or(in_refund_category) AS refund_group
FROM ${ledger_rows}
WHERE is_real AND merchant IS NOT NULL
GROUP BY ALL
