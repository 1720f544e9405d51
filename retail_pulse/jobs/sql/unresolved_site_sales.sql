-- Lines and revenue at sites the site or store dimension cannot resolve to a chain.
WITH tagged AS (
    SELECT l.country_key, l.site_key, l.sal_amt_wtax * l.euro_rate AS eur,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM site_dim s WHERE s.site_key = l.site_key AND s.country_key = l.country_key)
                THEN 'no_site'
            WHEN NOT EXISTS (
                SELECT 1 FROM site_dim s JOIN store_dim st
                  ON s.main_site_key = st.store_key AND s.country_key = st.country_key
                WHERE s.site_key = l.site_key AND s.country_key = l.country_key)
                THEN 'no_store'
        END AS reason
    FROM trx_line l
)
SELECT country_key, site_key, reason, COUNT(*) AS lines, CAST(SUM(eur) AS DOUBLE) AS revenue
FROM tagged WHERE reason IS NOT NULL GROUP BY 1, 2, 3
