-- Rows carrying the latest collection date of their (documento, base_origem).
SELECT documento, nome, tipo_documento, tipo_punicao, orgao_punicao, uf_punicao, abrangencia, descricao_fundamentacao,
       observacoes, base_origem, inicio_punicao, fim_punicao, data_coleta
FROM punicao QUALIFY data_coleta = max(data_coleta) OVER (PARTITION BY documento, base_origem)
