WITH parts AS (
    SELECT file_id, owner_id, string_split(file_path, '/') AS names FROM export_files
)
SELECT file_id, owner_id, names[1] AS source, names[2] AS file_name,
       p.source IS NOT NULL AS has_profile,
       coalesce(p.account, 'Unknown') AS account,
       coalesce(p.currency, 'AUD') AS currency
FROM parts
LEFT JOIN source_profiles p ON p.source = names[1]
WHERE len(names) = 2 AND names[1] <> '' AND names[2] LIKE '%.csv' AND names[2] NOT LIKE '.%'
