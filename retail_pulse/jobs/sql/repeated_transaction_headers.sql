-- Transaction keys with several header rows and the lines they multiply.
WITH k AS (
    SELECT country_key, date_key, site_key, trx_key, trx_type, rec_src,
        COUNT(*) AS header_rows, COUNT(DISTINCT card_key) AS distinct_cards,
        COUNT(DISTINCT (activity_type, card_key, cust_id, business_brand, delivery_channel, business_service, load_ts)) = 1
            AS exact_copies
    FROM trx_header
    GROUP BY ALL
    HAVING COUNT(*) >= 2
)
SELECT k.*, (
    SELECT COUNT(*) FROM trx_line l
    WHERE l.country_key = k.country_key AND l.date_key = k.date_key AND l.site_key = k.site_key
      AND l.trx_key = k.trx_key AND l.trx_type = k.trx_type AND l.rec_src = k.rec_src
) AS lines
FROM k
