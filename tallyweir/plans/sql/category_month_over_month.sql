WITH spending AS (
    SELECT owner_id, coalesce(category, 'Uncategorised') AS category, month,
           year(posted_at) * 12 + month(posted_at) AS number, sum(-amount) AS spend
    FROM ${ledger_rows}
    WHERE is_real AND amount < 0
    GROUP BY ALL
)
SELECT owner_id, category, s.month, s.spend,
       coalesce(sum(e.spend) FILTER (s.number - e.number = 1), 0) AS previous_spend,
       (s.spend - previous_spend)::DOUBLE / nullif(previous_spend, 0) AS change_ratio,
       coalesce(sum(e.spend) FILTER (s.number - e.number BETWEEN 1 AND 3), 0)::DOUBLE / 3
           AS trailing_mean,
       sum(e.spend) FILTER (e.month[:4] = s.month[:4] AND e.number <= s.number) AS year_to_date
FROM spending s
JOIN spending e USING (owner_id, category)
GROUP BY owner_id, category, s.month, s.spend
