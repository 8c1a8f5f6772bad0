SELECT owner_id, month,
       row_number() OVER (PARTITION BY owner_id, month
                          ORDER BY posted_at DESC, txn_id)::INT AS position,
       txn_id, posted_at, merchant, amount, account
FROM ${ledger_rows}
QUALIFY position <= 10
