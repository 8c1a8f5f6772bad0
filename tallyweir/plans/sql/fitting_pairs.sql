-- Every ordered pair of rows that could be the two legs of a transfer, whatever their flags.
SELECT a.owner_id, a, b, abs(epoch_us(a.posted_at) - epoch_us(b.posted_at)) AS elapsed
FROM ledger_txns a
JOIN ledger_txns b
  ON a.owner_id = b.owner_id
 AND a.account <> b.account
 AND b.amount BETWEEN -a.amount - 0.01 AND -a.amount + 0.01
 AND abs(a.posted_at::DATE - b.posted_at::DATE) <= 3
