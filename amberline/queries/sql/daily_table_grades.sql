-- Each table's worst overall grade on each date, with its place from worst (1) to best (3).
SELECT data_schema, data_table, snapshot_date,
       min(list_position(['Red', 'Amber', 'Green'], overall_table_health)) AS place,
       ['Red', 'Amber', 'Green'][place] AS health
FROM table_health
WHERE overall_table_health IN ('Red', 'Amber', 'Green')
GROUP BY data_schema, data_table, snapshot_date
