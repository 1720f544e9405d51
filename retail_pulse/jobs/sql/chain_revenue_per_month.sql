-- Revenue and lines per sale month, country and chain of lines at resolvable sites.
SELECT CAST(date_trunc('month', l.date_key) AS DATE) AS month, l.country_key, st.chain_type_desc,
    CAST(SUM(l.sal_amt_wtax * l.euro_rate) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM trx_line l
JOIN site_dim s ON l.site_key = s.site_key AND l.country_key = s.country_key
JOIN store_dim st ON s.main_site_key = st.store_key AND s.country_key = st.country_key
GROUP BY 1, 2, 3
