SELECT owner_id, month,
       coalesce(sum(-amount) FILTER (fixed), 0) AS fixed_spend,
       coalesce(sum(-amount) FILTER (fixed IS NOT TRUE AND f.recurring), 0) AS recurring_spend,
       sum(-amount) - fixed_spend - recurring_spend AS variable_spend,
       fixed_spend::DOUBLE / sum(-amount) AS fixed_share
FROM ${ledger_rows}
JOIN ${recurring_flag} f USING (owner_id, txn_id)
WHERE is_real AND amount < 0
GROUP BY owner_id, month
