SELECT owner_id, month, b.category, monthly_amount AS budget,
       coalesce(sum(-amount) FILTER (is_real AND amount < 0
                                     AND l.category = b.category), 0) AS spent,
       budget - spent AS remaining,
       spent > budget AS over_budget
FROM category_budgets b
JOIN ${ledger_rows} l USING (owner_id)
GROUP BY owner_id, month, b.category, monthly_amount
