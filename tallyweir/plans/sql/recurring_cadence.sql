WITH charges AS (
    SELECT owner_id, merchant, posted_at::DATE AS charged_on, sum(amount) AS amount,
           charged_on - lag(charged_on) OVER (PARTITION BY owner_id, merchant
                                              ORDER BY charged_on) AS gap
    FROM ledger_txns
    WHERE ledger_txns.amount < 0 AND merchant <> ''
    GROUP BY owner_id, merchant, charged_on
), cadences(cadence, shortest, longest) AS (
    VALUES ('weekly', 6, 8), ('fortnightly', 13, 15), ('monthly', 27, 33), ('quarterly', 85, 95)
)
SELECT owner_id, merchant, cadence,
       count(*) AS charge_days,
       list(gap ORDER BY gap NULLS LAST)[count(*) // 2]::INT AS median_gap,
       max(charged_on) AS last_date,
       last_date + median_gap AS next_due,
       last(amount ORDER BY charged_on) AS last_amount
FROM charges, cadences
GROUP BY owner_id, merchant, cadence
HAVING count(*) >= 4 AND 3 * count(*) FILTER (gap BETWEEN shortest AND longest) >= 2 * count(gap)
