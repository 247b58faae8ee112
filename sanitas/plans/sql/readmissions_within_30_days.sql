SELECT a.id_internacao, arg_min(d.id_internacao, (-d.id_tempo_alta, d.id_internacao)) AS id_internacao_anterior,
       CAST(a.id_tempo_internacao - max(d.id_tempo_alta) AS INT) AS dias_desde_alta, a.id_paciente, a.id_municipio
FROM fato_internacoes a JOIN fato_internacoes d
  ON a.id_paciente = d.id_paciente AND a.id_municipio = d.id_municipio AND a.id_tempo_internacao - d.id_tempo_alta BETWEEN 1 AND 30
WHERE d.id_tempo_alta >= d.id_tempo_internacao AND d.fl_obito IS DISTINCT FROM true
GROUP BY a.id_internacao, a.id_tempo_internacao, a.id_paciente, a.id_municipio
