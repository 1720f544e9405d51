-- Sales lines of July 2022 to June 2023.
SELECT * FROM trx_line WHERE date_key >= DATE '2022-07-01' AND date_key < DATE '2023-07-01'
