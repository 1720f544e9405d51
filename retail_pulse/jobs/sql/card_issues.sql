-- Cards with several households, a missing household, or used on headers without a card row.
WITH per_card AS (
    SELECT card_key, COUNT(DISTINCT account_key) AS accounts, COUNT(*) FILTER (WHERE account_key IS NULL) AS null_rows
    FROM loyalty_card GROUP BY card_key
), headers AS (
    SELECT card_key, COUNT(*) AS headers FROM trx_header WHERE card_key IS NOT NULL GROUP BY card_key
), issues AS (
    SELECT p.card_key, 'many_accounts' AS issue, p.accounts FROM per_card p WHERE p.accounts >= 2
    UNION ALL
    SELECT p.card_key, 'null_account', p.accounts FROM per_card p WHERE p.null_rows > 0
    UNION ALL
    SELECT h.card_key, 'unknown_card', 0 FROM headers h
    WHERE h.card_key <> '-1' AND NOT EXISTS (SELECT 1 FROM loyalty_card c WHERE c.card_key = h.card_key)
)
SELECT i.card_key, i.issue, CAST(i.accounts AS BIGINT) AS accounts, CAST(COALESCE(h.headers, 0) AS BIGINT) AS headers
FROM issues i LEFT JOIN headers h ON h.card_key = i.card_key
