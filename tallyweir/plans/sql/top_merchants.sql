SELECT owner_id, month,
       row_number() OVER (PARTITION BY owner_id, month
                          ORDER BY sum(amount), merchant NULLS LAST)::INT AS position,
       merchant, sum(amount) AS total, count(*) AS n
FROM ${ledger_rows}
WHERE is_real
GROUP BY owner_id, month, merchant
QUALIFY position <= 20
