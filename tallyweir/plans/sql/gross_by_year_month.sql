SELECT owner_id, strftime(posted_at, '%Y') AS year, strftime(posted_at, '%m') AS month,
       count(*) AS n, sum(greatest(amount, 0)) AS inflow, sum(least(amount, 0)) AS outflow
FROM ledger_txns
GROUP BY ALL
