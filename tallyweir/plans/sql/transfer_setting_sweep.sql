WITH settings AS (
    SELECT window_days, amount_tolerance::DECIMAL(18, 2) AS amount_tolerance
    FROM unnest([0, 1, 3, 7, 14]) w(window_days), unnest([0, 0.01, 0.5]) t(amount_tolerance)
), near AS MATERIALIZED (
    SELECT a.owner_id, a.txn_id, a.amount, abs(a.amount + b.amount) AS gap,
           abs(a.posted_at::DATE - b.posted_at::DATE) AS days_apart
    FROM ledger_txns a
    JOIN ledger_txns b ON a.owner_id = b.owner_id AND a.account <> b.account
    WHERE a.internal_transfer IS NOT TRUE AND b.internal_transfer IS NOT TRUE
      AND b.amount BETWEEN -a.amount - 0.5 AND -a.amount + 0.5
), flagged AS (
    SELECT DISTINCT window_days, amount_tolerance, owner_id, txn_id, amount
    FROM settings JOIN near ON days_apart <= window_days AND gap <= amount_tolerance
)
SELECT window_days, amount_tolerance,
       count(txn_id) AS flagged_rows,
       coalesce(sum(abs(amount)), 0) AS flagged_amount,
       count(DISTINCT owner_id) AS owners
FROM settings
LEFT JOIN flagged USING (window_days, amount_tolerance)
GROUP BY ALL
