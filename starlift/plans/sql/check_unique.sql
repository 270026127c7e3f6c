WITH $valid_sales
SELECT 'fact_id' AS rule_name, id_fact::VARCHAR AS key_text, '' AS key_city, count(*) AS row_count,
    count(DISTINCT (id_pelicula, id_teatro, id_sala, id_fecha, id_tipo_sala, boletos_vendidos,
        precio_boleto)) AS variants
FROM keyed_sales WHERE id_fact IS NOT NULL GROUP BY id_fact HAVING row_count > 1
UNION ALL
SELECT 'theater', theater_key, city_key, count(*),
    count(DISTINCT lower(strip_accents(zone_name))) AS variants
FROM valid_sales WHERE offers_theater GROUP BY theater_key, city_key HAVING variants > 1
UNION ALL
SELECT 'date', show_date::VARCHAR, '', count(*), count(DISTINCT weekday_name) AS variants
FROM valid_sales WHERE show_date IS NOT NULL AND weekday_name IS NOT NULL
GROUP BY show_date HAVING variants > 1
