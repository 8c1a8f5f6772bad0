SELECT row_id, owner_id, txn_id FROM ${staged_transactions}
