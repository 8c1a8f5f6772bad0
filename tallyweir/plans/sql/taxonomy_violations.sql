WITH used AS (
    SELECT 'ledger' AS origin, category, subcategory FROM ledger_txns
    UNION ALL SELECT 'rule', category, subcategory FROM merchant_rules
    UNION ALL SELECT 'budget', category, NULL FROM category_budgets
), judged AS (
    SELECT *,
           CASE WHEN category NOT IN (SELECT category FROM category_taxonomy)
                    THEN 'unknown_category'
                WHEN subcategory IS NOT NULL AND NOT EXISTS (
                        FROM category_taxonomy t
                        WHERE t.category = used.category
                          AND list_contains(t.subcategories, used.subcategory))
                    THEN 'unknown_subcategory' END AS problem
    FROM used
    WHERE category IS NOT NULL
)
SELECT *, count(*) AS n FROM judged WHERE problem IS NOT NULL GROUP BY ALL
