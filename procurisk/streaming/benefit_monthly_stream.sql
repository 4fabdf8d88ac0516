-- Payments, distinct recipients and amount per programme and reference month.
SELECT id_tipo_beneficio, ano_referencia, mes_referencia, count(*)::BIGINT AS n_pagamentos,
       count(DISTINCT nis_beneficiario)::BIGINT AS n_beneficiarios, sum(valor_parcela) AS valor_total
FROM beneficios_sociais GROUP BY ALL
