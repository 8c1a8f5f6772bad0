WITH totals AS (
    SELECT owner_id, month, coalesce(category, 'Uncategorised') AS category, sum(amount) AS total
    FROM ${ledger_rows}
    WHERE is_real
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY owner_id, month ORDER BY total, category)::INT AS position
FROM totals
