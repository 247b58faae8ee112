WITH chronic AS (
  SELECT id_categoria FROM dim_cid10_categoria WHERE id_grupo IN (SELECT id_grupo FROM dim_cid10_grupo WHERE fl_doenca_cronica)
), deaths AS (
  SELECT id_municipio, count(*) AS died FROM fato_internacoes
  WHERE fl_obito AND id_cid10_categoria IN (SELECT id_categoria FROM chronic) GROUP BY ALL
), times_in_band AS (
  SELECT id_municipio, ds_nivel, count(*) AS times FROM fato_indicadores_sociais JOIN dim_nivel_saneamento USING (id_nivel_saneamento) GROUP BY ALL
)
SELECT ds_municipio, ds_nivel, CAST(sum(died * times) AS BIGINT) AS total_obitos
FROM dim_municipio JOIN deaths USING (id_municipio) JOIN times_in_band USING (id_municipio) GROUP BY ALL
