-- Every header with each loyalty card row of its card key, or once without.
SELECT h.country_key, h.date_key, h.site_key, h.trx_key, h.trx_type, h.rec_src,
    h.activity_type, h.card_key, h.cust_id, h.business_brand, h.delivery_channel, h.business_service,
    c.account_key, c.country_key AS card_country, c.card_key IS NOT NULL AS card_matched
FROM trx_header h
LEFT JOIN loyalty_card c ON h.card_key = c.card_key
