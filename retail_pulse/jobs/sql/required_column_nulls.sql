-- Rows and NULL count of every column the report reads, per table.
SELECT 'trx_line' AS table_name, 'country_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(country_key) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'date_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(date_key) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'site_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(site_key) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'trx_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(trx_key) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'trx_type' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(trx_type) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'rec_src' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(rec_src) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'sal_amt_wtax' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(sal_amt_wtax) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'euro_rate' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(euro_rate) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'sal_unit_qty' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(sal_unit_qty) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'card_flag' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(card_flag) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_line' AS table_name, 'promo_flag' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(promo_flag) AS nulls FROM trx_line
UNION ALL
SELECT 'trx_header' AS table_name, 'country_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(country_key) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'date_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(date_key) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'site_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(site_key) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'trx_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(trx_key) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'trx_type' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(trx_type) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'rec_src' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(rec_src) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'activity_type' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(activity_type) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'card_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(card_key) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'cust_id' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(cust_id) AS nulls FROM trx_header
UNION ALL
SELECT 'trx_header' AS table_name, 'business_brand' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(business_brand) AS nulls FROM trx_header
UNION ALL
SELECT 'loyalty_card' AS table_name, 'card_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(card_key) AS nulls FROM loyalty_card
UNION ALL
SELECT 'loyalty_card' AS table_name, 'account_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(account_key) AS nulls FROM loyalty_card
UNION ALL
SELECT 'site_dim' AS table_name, 'site_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(site_key) AS nulls FROM site_dim
UNION ALL
SELECT 'site_dim' AS table_name, 'country_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(country_key) AS nulls FROM site_dim
UNION ALL
SELECT 'site_dim' AS table_name, 'main_site_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(main_site_key) AS nulls FROM site_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'store_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(store_key) AS nulls FROM store_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'country_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(country_key) AS nulls FROM store_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'chain_type_key' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(chain_type_key) AS nulls FROM store_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'chain_type_desc' AS column_name, true AS present, COUNT(*) AS rows, COUNT(*) - COUNT(chain_type_desc) AS nulls FROM store_dim
