SELECT min(id_internacao) AS first_id, count(*) AS copies, list(id_internacao ORDER BY id_internacao) AS ids
FROM fato_internacoes
GROUP BY id_cid10_categoria, id_municipio, id_tempo_internacao, id_tempo_alta, id_paciente, id_estabelecimento,
         id_procedimento, id_desfecho, id_tipo_leito, vl_total_internacao, nu_dias_permanencia, nu_dias_uti, fl_obito,
         fl_internacao_eletiva, fl_gestante, co_aih, ds_competencia
HAVING count(*) >= 2
