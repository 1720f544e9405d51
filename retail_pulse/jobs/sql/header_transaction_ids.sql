-- Every header with its pipe-separated transaction id (NULL if any part is).
SELECT country_key, date_key, site_key, trx_key, trx_type, rec_src,
    country_key || '|' || strftime(date_key, '%Y-%m-%d') || '|' || site_key || '|' || trx_key || '|' ||
    trx_type || '|' || rec_src AS trx_id
FROM trx_header
