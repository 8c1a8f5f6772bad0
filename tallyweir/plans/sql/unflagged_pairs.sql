-- The fitting pairs in which neither row is flagged yet.
SELECT * FROM ${fitting_pairs}
WHERE a.internal_transfer IS NOT TRUE AND b.internal_transfer IS NOT TRUE
