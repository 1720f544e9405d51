-- Lines with no header per sale month and country.
SELECT CAST(date_trunc('month', l.date_key) AS DATE) AS month, l.country_key,
    COUNT(*) AS orphan_lines,
    COUNT(DISTINCT (l.country_key, l.date_key, l.site_key, l.trx_key, l.trx_type, l.rec_src)) AS orphan_transactions,
    CAST(SUM(l.sal_amt_wtax * l.euro_rate) AS DOUBLE) AS orphan_revenue
FROM trx_line l
WHERE NOT EXISTS (
    SELECT 1 FROM trx_header h
    WHERE l.country_key = h.country_key AND l.date_key = h.date_key AND l.site_key = h.site_key
      AND l.trx_key = h.trx_key AND l.trx_type = h.trx_type AND l.rec_src = h.rec_src
)
GROUP BY 1, 2
