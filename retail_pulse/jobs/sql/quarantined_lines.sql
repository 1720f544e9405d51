-- One row per (line, failed check), with all failed checks of the line in check order.
WITH r AS (
    SELECT *, list_filter([
        CASE WHEN country_key IS NULL OR date_key IS NULL OR site_key IS NULL OR trx_key IS NULL
              OR trx_type IS NULL OR rec_src IS NULL THEN 'null_key' END,
        CASE WHEN sal_amt_wtax IS NULL THEN 'null_amount' END,
        CASE WHEN euro_rate IS NULL THEN 'null_rate' END,
        CASE WHEN sal_unit_qty IS NULL THEN 'null_qty' END,
        CASE WHEN card_flag IS NULL OR card_flag NOT IN ('0', '1') THEN 'bad_card_flag' END,
        CASE WHEN promo_flag IS NULL OR promo_flag NOT IN ('0', '1') THEN 'bad_promo_flag' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM trx_line
)
SELECT country_key, date_key, site_key, trx_key, trx_type, rec_src, line_num, item_key, sal_amt_wtax, euro_rate,
    sal_unit_qty, card_flag, promo_flag, load_ts, unnest(failed) AS reason, array_to_string(failed, ',') AS reasons
FROM r WHERE len(failed) > 0
