SELECT owner_id, month[:4]::INT AS year, count(*) AS active_months,
       sum(income) AS income, sum(expenses) AS expenses, sum(refunds) AS refunds, sum(net) AS net,
       sum(transfer_amount) AS transfer_amount,
       first(month ORDER BY expenses, month) AS costliest_month
FROM ${dashboard_summary}
GROUP BY ALL
