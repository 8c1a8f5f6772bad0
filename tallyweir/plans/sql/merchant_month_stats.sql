SELECT owner_id, merchant, month, count(*) AS n, avg(abs(amount)) AS avg_amt,
       count(*) OVER (PARTITION BY owner_id, merchant) AS month_hits
FROM ${ledger_rows}
WHERE posted_at >= '2025-06-07 08:00:00'
GROUP BY owner_id, merchant, month
