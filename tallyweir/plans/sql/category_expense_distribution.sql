SELECT owner_id, month, category, -total AS spend,
       total::DOUBLE / sum(total) OVER (PARTITION BY owner_id, month) AS share
FROM ${category_breakdown}
WHERE total < 0 AND NOT refund_group
