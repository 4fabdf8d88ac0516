-- Sanctions against companies (type J), repeated rows kept.
SELECT documento AS cnpj, base_origem, tipo_punicao, data_coleta, orgao_punicao FROM punicao WHERE tipo_documento = 'J'
