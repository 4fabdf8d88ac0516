-- Politician-company links (partner, or money above 20,000) where the company carries a risk signal.
WITH links AS (
    SELECT cnpj, cpf_politico, string_agg(DISTINCT conexao, '; ' ORDER BY conexao) AS conexoes FROM (
        SELECT p.cnpj, p.cpf AS cpf_politico, 'socio' AS conexao FROM partner_politician p
        WHERE p.cnpj IN (SELECT documento FROM fornecedor)
        UNION SELECT d.cnpj, d.cpf_candidato, 'doador_empresa' FROM company_donor d WHERE d.cnpj IN (SELECT documento FROM fornecedor)
            GROUP BY 1, 2 HAVING sum(d.valor_doado) > 20000
        UNION SELECT v.cnpj, v.cpf_candidato, 'fornecedor_empresa' FROM company_campaign_vendor v WHERE v.cnpj IN (SELECT documento FROM fornecedor)
            GROUP BY 1, 2 HAVING sum(v.valor_despesa) > 20000
        UNION SELECT d.cnpj, d.cpf_candidato, 'doador_socio' FROM partner_donor d WHERE d.cnpj IN (SELECT documento FROM fornecedor)
            GROUP BY 1, 2 HAVING sum(d.valor_doado) > 20000
        UNION SELECT v.cnpj, v.cpf_candidato, 'fornecedor_socio' FROM partner_campaign_vendor v WHERE v.cnpj IN (SELECT documento FROM fornecedor)
            GROUP BY 1, 2 HAVING sum(v.valor_despesa) > 20000
    ) GROUP BY cnpj, cpf_politico
), risks AS (
    SELECT id_base, cnpj, string_agg(DISTINCT risco, '; ' ORDER BY risco) AS riscos FROM (
        SELECT id_base, cnpj, 'socio_beneficiario' AS risco FROM supplier_flags WHERE cnpj IN (SELECT cnpj FROM partner_beneficiary)
        UNION SELECT id_base, cnpj_empresa_top_loser, 'top_loser' FROM collusion_top_loser
        UNION SELECT id_base, cnpj_empresa_vencedora, 'ganhadora_top_loser' FROM collusion_top_loser
        UNION SELECT id_base, cnpj, 'precocidade_contrato' FROM company_precocity
            GROUP BY id_base, cnpj HAVING min(dias_ate_contrato) <= 150
        UNION SELECT k.id_base, k.cnpj, 'sem_funcionario' FROM supplier_flags k JOIN headcount_by_year h ON h.cnpj = k.cnpj
            WHERE greatest(n_funcionarios_2010, n_funcionarios_2011, n_funcionarios_2012, n_funcionarios_2013, n_funcionarios_2014, n_funcionarios_2015, n_funcionarios_2016, n_funcionarios_2017, n_funcionarios_2018) = 0
    ) GROUP BY id_base, cnpj
), network AS (
    SELECT r.id_base, l.cpf_politico, l.cnpj, r.riscos, l.conexoes FROM links l JOIN risks r ON r.cnpj = l.cnpj
)
SELECT * FROM network
