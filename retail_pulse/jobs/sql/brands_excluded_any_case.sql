-- Each distinct brand, lower-cased, and whether it is excluded regardless of case.
SELECT DISTINCT business_brand, lower(business_brand) AS lowered, lower(business_brand) IN ('supeco') AS excluded
FROM trx_header
