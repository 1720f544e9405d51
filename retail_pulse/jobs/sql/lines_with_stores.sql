-- Lines with the main store and chain of their site.
SELECT l.*, st.store_key, st.chain_type_key, st.chain_type_desc
FROM trx_line l
JOIN site_dim s ON l.site_key = s.site_key AND l.country_key = s.country_key
JOIN store_dim st ON s.main_site_key = st.store_key AND s.country_key = st.country_key
