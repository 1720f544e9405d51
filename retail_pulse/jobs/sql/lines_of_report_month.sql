-- Sales lines sold in June 2024.
SELECT * FROM trx_line WHERE date_key >= DATE '2024-06-01' AND date_key < DATE '2024-07-01'
