-- Distinct (window, member, country, chain) of Italian loyalty households in the current
-- (M-11 to M) and prior (M-23 to M-12) windows of month M, written from the
-- definition: line-level joins, exclusions, matched non-sentinel cards only.
WITH base AS (
    SELECT
        CAST(date_trunc('month', l.date_key) AS DATE) AS month,
        CASE WHEN h.activity_type = 'ECM' THEN 'E-commerce' ELSE st.chain_type_desc END AS label,
        c.account_key
    FROM trx_line l
    LEFT JOIN trx_header h
      ON l.country_key = h.country_key AND l.date_key = h.date_key AND l.site_key = h.site_key
     AND l.trx_key = h.trx_key AND l.trx_type = h.trx_type AND l.rec_src = h.rec_src
    LEFT JOIN loyalty_card c ON h.card_key = c.card_key
    JOIN site_dim s ON l.site_key = s.site_key AND l.country_key = s.country_key
    JOIN store_dim st ON s.main_site_key = st.store_key AND s.country_key = st.country_key
    WHERE l.country_key = 'ITA'
      AND st.chain_type_key <> 'CAC'
      AND st.chain_type_desc NOT IN ('SUPECO', 'Galerie', 'AUTRES')
      AND l.date_key >= DATE '{m_23}' AND l.date_key < DATE '{m1}'
      AND c.card_key <> '-1'
)
SELECT DISTINCT
    CASE WHEN month >= DATE '{m_11}' THEN 'current' ELSE 'prior' END AS "window",
    account_key AS member_id, 'IT' AS Country, label AS Enseigne
FROM base
