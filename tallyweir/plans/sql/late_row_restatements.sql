WITH timed AS (
    SELECT *, imported_at >= date_trunc('month', posted_at) + INTERVAL 1 MONTH AS is_late
    FROM ${ledger_rows}
)
SELECT owner_id, month,
       count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (NOT is_late) AS on_time_rows,
       coalesce(sum(least(amount, 0)) FILTER (is_real AND NOT is_late), 0) AS reported_expenses,
       coalesce(sum(least(amount, 0)) FILTER (is_real), 0) AS final_expenses,
       max(imported_at) AS last_imported_at
FROM timed
GROUP BY ALL
HAVING late_rows > 0
