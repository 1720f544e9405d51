-- Accounts and customer ids linked through shared transactions, grouped by reachability:
-- each node's group is the smallest type:id it can reach (recursive closure).
WITH RECURSIVE links AS (
    SELECT DISTINCT 'account:' || c.account_key AS a, 'customer:' || h.cust_id AS b
    FROM trx_header h JOIN loyalty_card c ON h.card_key = c.card_key
    WHERE h.cust_id IS NOT NULL AND h.card_key <> '-1' AND c.account_key IS NOT NULL
), edges AS (
    SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links
), reach(start, node) AS (
    SELECT DISTINCT src, src FROM edges
    UNION
    SELECT r.start, e.dst FROM reach r JOIN edges e ON e.src = r.node
), groups AS (
    SELECT node, MIN(start) AS group_id FROM reach GROUP BY node
)
SELECT split_part(node, ':', 1) AS node_type, substr(node, strpos(node, ':') + 1) AS node_id, group_id,
    COUNT(*) OVER (PARTITION BY group_id) AS group_size
FROM groups
