-- Valid staged rows with their fingerprint.
SELECT * REPLACE (coalesce(description_raw, '') AS description_raw),
       sha1(concat_ws('|',
            account,
            replace(strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
            regexp_replace(amount::VARCHAR, '0$', ''),
            coalesce(description_raw, ''))) AS txn_id
FROM staged_rows
WHERE posted_at IS NOT NULL AND amount IS NOT NULL
