-- Staged rows with their merchant. Without look-around, adjacent country words take two passes.
WITH spaced AS (
    SELECT *, trim(regexp_replace(coalesce(description_raw, ''),
                                  '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS tidy
    FROM staged_rows
), once AS (
    SELECT *, regexp_replace(tidy, '(^|[^\pL\pN_])[Aa][Uu]($|[^\pL\pN_])', '\1\2', 'g') AS fewer
    FROM spaced
), twice AS (
    SELECT *, regexp_replace(fewer, '(^|[^\pL\pN_])[Aa][Uu]($|[^\pL\pN_])', '\1\2', 'g') AS bare
    FROM once
)
SELECT * EXCLUDE (tidy, fewer, bare),
       trim(regexp_replace(bare, '\*+\p{Nd}{2,}$', ''), ' ') AS merchant
FROM twice
