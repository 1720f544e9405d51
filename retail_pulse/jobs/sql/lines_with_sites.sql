-- Lines with their site row; lines at unknown sites drop out.
SELECT l.*, s.main_site_key, s.site_type
FROM trx_line l
JOIN site_dim s ON l.site_key = s.site_key AND l.country_key = s.country_key
