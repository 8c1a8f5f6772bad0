SELECT owner_id, month,
       coalesce(sum(amount) FILTER (is_real AND amount > 0
                                    AND NOT in_refund_category), 0) AS income,
       coalesce(sum(amount) FILTER (is_real AND amount < 0), 0) AS expenses,
       coalesce(sum(amount) FILTER (is_real AND in_refund_category), 0) AS refunds,
       income + expenses + refunds AS net,
       count(*) FILTER (NOT is_real) AS transfer_count,
       coalesce(sum(abs(amount)) FILTER (NOT is_real), 0) AS transfer_amount,
       count(*) AS total_rows,
       count(*) FILTER (is_real) AS real_rows
FROM ${ledger_rows}
GROUP BY owner_id, month
