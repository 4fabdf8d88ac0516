-- Next month to fetch per programme, as yyyyMM.
SELECT id_tipo_beneficio, strftime(make_date(max(ano_referencia * 100 + mes_referencia) // 100,
       max(ano_referencia * 100 + mes_referencia) % 100, 1) + INTERVAL 1 MONTH, '%Y%m') AS proximo_mes
FROM beneficios_sociais GROUP BY 1
