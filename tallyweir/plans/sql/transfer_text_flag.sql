WITH texts AS (
    SELECT row_id, amount,
           lower(coalesce(description_raw, '')) AS described,
           lower(merchant) AS named
    FROM ${staged_merchants}
)
SELECT row_id,
       CASE WHEN list_bool_or([
                    regexp_matches(wording,
                        '(^|[^\pL\pN_])(general credit card deposit|card payment|payment received|'
                        || 'bpay|direct debit|transfer|pay anyone|qantas money|visa|mastercard|'
                        || 'amex)($|[^\pL\pN_])')
                    FOR wording IN [described, named]]) THEN 1
            WHEN regexp_matches(described, 'card payment|internal transfer|account sweep') THEN 2
            WHEN list_bool_or([
                    regexp_matches(wording, 'transfer|withdrawal|deposit|internal|sweep')
                    FOR wording IN [described, named]])
                 AND abs(amount) >= 100 AND amount % 50 = 0
                 AND NOT regexp_matches(named, 'rent|bpay|bill|insurance|utilities') THEN 3
       END AS tier,
       tier IS NOT NULL AS internal_transfer
FROM texts
