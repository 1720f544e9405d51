-- Every distinct sales line with its newest header, the household that its card was last issued to, and its chain.
WITH headers AS (
    SELECT *, TRUE AS has_header FROM trx_header
    QUALIFY row_number() OVER (
        PARTITION BY country_key, date_key, site_key, trx_key, trx_type, rec_src
        ORDER BY load_ts DESC, activity_type DESC NULLS LAST, card_key DESC NULLS LAST, cust_id DESC NULLS LAST) = 1
),
cards AS (
    SELECT card_key, account_key FROM loyalty_card
    WHERE card_key <> '-1'
    QUALIFY row_number() OVER (
        PARTITION BY card_key ORDER BY issued_on DESC NULLS LAST, account_key DESC NULLS LAST) = 1
),
sites AS (
    SELECT site_key, country_key, max(main_site_key) AS main_site_key FROM site_dim GROUP BY ALL
),
stores AS (
    SELECT store_key, country_key, upper(trim(chain_type_desc)) AS chain FROM store_dim
    QUALIFY row_number() OVER (
        PARTITION BY store_key, country_key
        ORDER BY chain_type_key DESC NULLS LAST, chain_type_desc DESC NULLS LAST) = 1
)
SELECT
    l.country_key, l.date_key, l.site_key, l.trx_key, l.trx_type, l.rec_src, l.line_num, l.item_key,
    CAST(CAST(l.sal_amt_wtax AS DECIMAL(18, 2)) * CAST(l.euro_rate AS DECIMAL(12, 6)) AS DOUBLE) AS revenue,
    l.sal_unit_qty, l.card_flag, l.promo_flag, l.load_ts, coalesce(h.has_header, FALSE) AS has_header,
    h.activity_type, h.card_key, h.cust_id, c.account_key, t.store_key, t.chain
FROM (SELECT DISTINCT * FROM trx_line) AS l
LEFT JOIN headers AS h USING (country_key, date_key, site_key, trx_key, trx_type, rec_src)
LEFT JOIN cards AS c ON c.card_key = h.card_key
LEFT JOIN sites AS s ON s.site_key = l.site_key AND s.country_key = l.country_key
LEFT JOIN stores AS t ON t.store_key = s.main_site_key AND t.country_key = s.country_key
