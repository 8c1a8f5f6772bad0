SELECT owner_id, month,
       CASE WHEN is_refund IS NOT TRUE THEN 'category_only'
            WHEN in_refund_category THEN 'both'
            ELSE 'keyword_only' END AS kind,
       count(*) AS n,
       count(*) FILTER (NOT is_real) AS transfer_rows,
       sum(greatest(amount, 0)) AS inflow,
       sum(least(amount, 0)) AS outflow
FROM ${ledger_rows}
WHERE is_refund OR in_refund_category
GROUP BY ALL
