-- Each distinct header card key: sentinel flag, match flag and household.
SELECT DISTINCT k.card_key, k.card_key = '-1' AS is_sentinel, c.card_key IS NOT NULL AS matched,
    CASE WHEN k.card_key <> '-1' THEN c.account_key END AS member_id
FROM (SELECT DISTINCT card_key FROM trx_header) k
LEFT JOIN loyalty_card c ON k.card_key = c.card_key
