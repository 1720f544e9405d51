-- Lines with their header, without brand supeco in any case or a NULL brand.
SELECT l.*, h.activity_type, h.card_key, h.cust_id, h.business_brand, h.delivery_channel, h.business_service
FROM trx_line l
LEFT JOIN trx_header h
  ON l.country_key = h.country_key AND l.date_key = h.date_key AND l.site_key = h.site_key
 AND l.trx_key = h.trx_key AND l.trx_type = h.trx_type AND l.rec_src = h.rec_src
WHERE lower(h.business_brand) NOT IN ('supeco')
