-- Distinct (country, activity, chain) of the joined sales with the report label.
SELECT DISTINCT l.country_key, h.activity_type, st.chain_type_desc,
    CASE WHEN h.activity_type = 'ECM' THEN 'E-commerce' ELSE st.chain_type_desc END AS label
FROM trx_line l
LEFT JOIN trx_header h
  ON l.country_key = h.country_key AND l.date_key = h.date_key AND l.site_key = h.site_key
 AND l.trx_key = h.trx_key AND l.trx_type = h.trx_type AND l.rec_src = h.rec_src
JOIN site_dim s ON l.site_key = s.site_key AND l.country_key = s.country_key
JOIN store_dim st ON s.main_site_key = st.store_key AND s.country_key = st.country_key
