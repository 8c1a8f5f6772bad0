SELECT owner_id, txn_id, posted_at, description_raw, merchant, amount, currency, account, method,
       balance, reference, category, subcategory, fixed, recurring, internal_transfer, source,
       imported_at, is_refund, month
FROM ${ledger_rows}
WHERE month = '2025-08'
