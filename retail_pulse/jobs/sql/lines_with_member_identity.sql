-- Every (line, header, card) row with its member id, carded flag and member-set flag.
SELECT l.*,
    CASE l.country_key
        WHEN 'ITA' THEN CASE WHEN c.card_key IS NOT NULL AND c.card_key <> '-1' THEN c.account_key END
        WHEN 'ESP' THEN h.cust_id
    END AS member_id,
    CASE l.country_key
        WHEN 'ITA' THEN coalesce(l.card_flag = '1', false)
        WHEN 'ESP' THEN h.cust_id IS NOT NULL
    END AS carded,
    CASE l.country_key
        WHEN 'ITA' THEN coalesce(c.card_key IS NOT NULL AND c.card_key <> '-1', false)
        WHEN 'ESP' THEN true
    END AS in_member_set
FROM trx_line l
LEFT JOIN trx_header h
  ON l.country_key = h.country_key AND l.date_key = h.date_key AND l.site_key = h.site_key
 AND l.trx_key = h.trx_key AND l.trx_type = h.trx_type AND l.rec_src = h.rec_src
LEFT JOIN loyalty_card c ON h.card_key = c.card_key
