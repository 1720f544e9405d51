-- Each source country with its report code; unmapped codes pass through.
SELECT DISTINCT country_key,
    CASE country_key WHEN 'ITA' THEN 'IT' WHEN 'ESP' THEN 'SP' ELSE country_key END AS report_code
FROM trx_line
