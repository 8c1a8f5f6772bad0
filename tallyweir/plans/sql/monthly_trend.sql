WITH latest AS (
    SELECT * FROM ${dashboard_summary}
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY month DESC) <= 6
)
SELECT owner_id, month, row_number() OVER (PARTITION BY owner_id ORDER BY month)::INT AS position,
       income, expenses, refunds, net
FROM latest
