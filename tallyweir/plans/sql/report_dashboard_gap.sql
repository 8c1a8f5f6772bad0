WITH truth AS (
    SELECT owner_id, month, sum(amount) AS real_total FROM ${ledger_rows} WHERE is_real GROUP BY ALL
)
SELECT owner_id, month, real_total,
       real_total - r.net AS dropped_inflow,
       d.net - real_total AS negative_refunds,
       r.net AS report_net,
       d.net AS dashboard_net
FROM truth
JOIN ${report_summary} r USING (owner_id, month)
JOIN ${dashboard_summary} d USING (owner_id, month)
WHERE r.net <> real_total OR d.net <> real_total
