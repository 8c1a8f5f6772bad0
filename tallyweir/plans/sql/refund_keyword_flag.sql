SELECT row_id,
       regexp_matches(
           lower(coalesce(description_raw, '')),
           'refund|return|credit|adjustment|reversal|chargeback|dispute|correction|overcharge'
       ) AS is_refund
FROM staged_rows
