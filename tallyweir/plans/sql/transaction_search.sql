SELECT search, owner_id, txn_id,
       row_number() OVER (PARTITION BY search, owner_id
                          ORDER BY posted_at DESC, txn_id) AS position,
       posted_at, description_raw, amount
FROM ledger_txns, unnest(['café', 'zippway eats', 'refund parcelwyn']) s(search)
WHERE list_bool_and([contains(lower(description_raw), term) FOR term IN string_split(search, ' ')])
