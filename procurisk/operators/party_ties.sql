-- Distinct parties per company through partners who ran, donations and campaign payments.
WITH ties AS (
    SELECT cnpj, partido FROM partner_politician WHERE cnpj IS NOT NULL
    UNION SELECT cnpj, partido FROM company_donor WHERE cnpj IS NOT NULL
    UNION SELECT cnpj, partido FROM partner_donor WHERE cnpj IS NOT NULL
    UNION SELECT cnpj, partido FROM company_campaign_vendor WHERE cnpj IS NOT NULL
    UNION SELECT cnpj, partido FROM partner_campaign_vendor WHERE cnpj IS NOT NULL
)
SELECT cnpj, count(partido)::BIGINT AS n_vinculos_partidarios,
       coalesce(string_agg(partido, '; ' ORDER BY partido), '') AS vinculo_partidario
FROM ties GROUP BY cnpj
