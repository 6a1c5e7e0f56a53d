WITH firsts AS (SELECT city, member_id, year(min(joined)) AS anio FROM members GROUP BY ALL),
cohorts AS (SELECT DISTINCT city, anio FROM firsts)
SELECT * FROM (VALUES
    ('members_usuarios_ciudad_aux3', 'city', 'string', 'string', 'ok',
        (SELECT count(city) FROM cohorts)),
    ('members_usuarios_ciudad_aux3', 'anio', 'int', 'int', 'ok', (SELECT count(anio) FROM cohorts)),
    ('members_usuarios_ciudad_aux3', 'count_member', 'int', 'bigint', 'needs_cast',
        (SELECT count(*) FROM cohorts)),
    ('members_aux3_filtros', 'city', 'string', 'string', 'ok', (SELECT count(city) FROM cohorts)),
    ('members_aux3_filtros', 'anio', 'int', 'int', 'ok', (SELECT count(anio) FROM cohorts)),
    ('members_aux3_filtros', 'count_member', 'int', NULL, 'missing_column', 0),
    ('usuarios_anuales_por_ciudad', 'country', 'string', NULL, 'missing_folder', 0),
    ('usuarios_anuales_por_ciudad', 'state', 'string', NULL, 'missing_folder', 0),
    ('usuarios_anuales_por_ciudad', 'city', 'string', NULL, 'missing_folder', 0),
    ('usuarios_anuales_por_ciudad', 'anio', 'int', NULL, 'missing_folder', 0),
    ('usuarios_anuales_por_ciudad', 'cont_members', 'int', NULL, 'missing_folder', 0)
) AS findings(serving_table, column_name, declared_type, stored_type, finding, filled_values)
