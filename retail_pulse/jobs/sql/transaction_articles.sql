-- Exact quantity per transaction key and the whole articles it rounds to.
SELECT country_key, date_key, site_key, trx_key, trx_type, rec_src,
    SUM(sal_unit_qty) AS qty, CAST(ROUND(SUM(sal_unit_qty)) AS BIGINT) AS articles
FROM trx_line
GROUP BY country_key, date_key, site_key, trx_key, trx_type, rec_src
