-- Ledger rows with the derived values that most statements need.
SELECT *,
       strftime(posted_at, '%Y-%m') AS month,
       internal_transfer IS NOT TRUE AS is_real,
       (category = 'Income' AND subcategory = 'Refunds') IS TRUE AS in_refund_category
FROM ledger_txns
