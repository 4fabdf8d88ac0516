-- Per supplier: partners, activities, sanctions and risky partners.
SELECT f.id_fornecedor, f.documento AS cnpj_empresa, f.nome AS nome_empresa, c.n_socios::BIGINT AS n_socios,
       pp.n AS n_socios_politicos, a.n_cnaes, a.n_cnaes_classes, a.n_cnaes_grupos, a.n_cnaes_divisoes,
       pn.n AS n_punicoes, ps.n AS n_socios_punidos, pb.n AS n_socios_beneficiarios
FROM fornecedor f
LEFT JOIN company_register_latest c ON c.cnpj = f.documento
LEFT JOIN (SELECT cnpj, count(DISTINCT cpf) AS n FROM partner_politician GROUP BY cnpj) pp ON pp.cnpj = f.documento
LEFT JOIN activity_diversity a ON a.cnpj = f.documento
LEFT JOIN (SELECT documento, count(*) AS n FROM sanction_replace_by_key GROUP BY documento) pn ON pn.documento = f.documento
LEFT JOIN (SELECT cnpj, count(DISTINCT cpf) AS n FROM partner_sanctioned GROUP BY cnpj) ps ON ps.cnpj = f.documento
LEFT JOIN (SELECT cnpj, count(DISTINCT cpf_socio_beneficiario) AS n FROM partner_beneficiary GROUP BY cnpj) pb ON pb.cnpj = f.documento
