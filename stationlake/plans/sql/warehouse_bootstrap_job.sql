-- uses: relation_names, usable_places
SELECT layer, relation_name, if(layer = 'gold', 'view', 'table') AS kind,
       if(relation_name = 'dim_municipalities', (SELECT count(*) FROM usable_places), 0) AS row_count
FROM relation_names
