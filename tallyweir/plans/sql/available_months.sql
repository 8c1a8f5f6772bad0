SELECT DISTINCT owner_id, month,
       dense_rank() OVER (PARTITION BY owner_id ORDER BY month)::INT AS position
FROM ${ledger_rows}
