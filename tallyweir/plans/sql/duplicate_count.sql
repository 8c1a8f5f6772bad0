WITH valid AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, owner_id, txn_id) AS copies
    FROM ${staged_transactions}
)
SELECT batch_id,
       count(txn_id) AS valid_rows,
       count(*) FILTER (copies > 1) AS duplicate_rows,
       count(DISTINCT owner_id || txn_id) AS distinct_rows
FROM (SELECT DISTINCT batch_id FROM staged_rows)
LEFT JOIN valid USING (batch_id)
GROUP BY batch_id
