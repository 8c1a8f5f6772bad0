WITH figures AS (SELECT * EXCLUDE (month) FROM ${report_summary} WHERE month = '2025-08')
SELECT owner_id, '2025-08' AS month, coalesce(COLUMNS(figures.* EXCLUDE (owner_id)), 0)
FROM (SELECT DISTINCT owner_id FROM ledger_txns)
LEFT JOIN figures USING (owner_id)
