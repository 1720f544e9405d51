-- Sales lines of source country ITA.
SELECT * FROM trx_line WHERE country_key IN ('ITA')
