WITH marked AS (
    SELECT *, month = '2025-08' AS by_label,
           posted_at >= '2025-08-01' AND posted_at < '2025-09-01' AS by_range
    FROM ${ledger_rows}
)
SELECT owner_id, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS total_rows,
       count(*) FILTER (by_label) AS label_rows,
       sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) FILTER (by_label) AS label_inflow,
       sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) FILTER (by_label) AS label_outflow,
       count(*) FILTER (by_range) AS range_rows,
       sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) FILTER (by_range) AS range_inflow,
       sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) FILTER (by_range) AS range_outflow,
       min(posted_at) FILTER (by_range) AS month_first_at,
       max(posted_at) FILTER (by_range) AS month_last_at,
       count(DISTINCT year(posted_at)) FILTER (by_range) AS distinct_years,
       count(DISTINCT month(posted_at)) FILTER (by_range) AS distinct_months
FROM marked
GROUP BY owner_id
