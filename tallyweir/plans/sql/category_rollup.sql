WITH named AS (
    SELECT owner_id, month, amount,
           coalesce(category, 'Uncategorised') AS category,
           coalesce(subcategory, 'Unspecified') AS subcategory
    FROM ${ledger_rows}
    WHERE is_real
)
SELECT CASE WHEN month IS NULL THEN 'all'
            WHEN category IS NULL THEN 'month'
            WHEN subcategory IS NULL THEN 'category'
            ELSE 'subcategory' END AS level,
       month, category, subcategory,
       sum(amount) AS total, count(*) AS n, count(DISTINCT owner_id) AS owners
FROM named
GROUP BY ROLLUP (month, category, subcategory)
HAVING n > 0
