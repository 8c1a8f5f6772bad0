WITH merchants AS (SELECT * FROM ${merchant_breakdown})
SELECT owner_id, month, 'other' AS side,
       row_number() OVER (PARTITION BY owner_id, month ORDER BY total, merchant)::INT AS position,
       merchant, total, n
FROM merchants WHERE NOT refund_group QUALIFY position <= 20
UNION ALL
SELECT owner_id, month, 'refund',
       row_number() OVER (PARTITION BY owner_id, month
                          ORDER BY total DESC, merchant)::INT AS position,
       merchant, total, n
FROM merchants WHERE refund_group QUALIFY position <= 10
