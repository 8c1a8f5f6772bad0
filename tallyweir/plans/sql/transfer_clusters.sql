WITH RECURSIVE links AS MATERIALIZED (
    SELECT owner_id, a.txn_id AS txn_id, b.txn_id AS other FROM ${unflagged_pairs}
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.owner_id, r.txn_id, l.other
    FROM reachable r JOIN links l ON l.owner_id = r.owner_id AND l.txn_id = r.other
)
SELECT r.owner_id, r.txn_id,
       min(other) AS cluster_id, count(*) AS cluster_size, sum(amount) AS cluster_net
FROM reachable r
JOIN ledger_txns l ON l.owner_id = r.owner_id AND l.txn_id = r.other
GROUP BY ALL
