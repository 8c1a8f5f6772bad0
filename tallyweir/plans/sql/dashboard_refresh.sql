SELECT owner_id, count(*) OVER (PARTITION BY owner_id) AS months_available, * EXCLUDE (owner_id)
FROM ${dashboard_summary}
QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY month = '2025-09' DESC, month DESC) = 1
