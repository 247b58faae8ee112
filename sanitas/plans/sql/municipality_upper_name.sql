SELECT id_municipio, ds_municipio, upper(ds_municipio) AS ds_municipio_upper FROM dim_municipio
