-- Sales lines of July 2023 to June 2024.
SELECT * FROM trx_line WHERE date_key >= DATE '2023-07-01' AND date_key < DATE '2024-07-01'
