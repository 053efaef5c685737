WITH described AS (
    SELECT 'yellow' AS service, 'declared' AS side, row_number() OVER () AS place, * FROM (DESCRIBE yellow_trips)
    UNION ALL SELECT 'green', 'declared', row_number() OVER (), * FROM (DESCRIBE green_trips)
    UNION ALL SELECT 'yellow', 'delivered', row_number() OVER (), * FROM (DESCRIBE yellow_updates)
    UNION ALL SELECT 'green', 'delivered', row_number() OVER (), * FROM (DESCRIBE green_updates)
),
fields AS (
    SELECT service, side, lower(column_name) AS field_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS kind,
           row_number() OVER (PARTITION BY service, side ORDER BY place)::INTEGER AS position
    FROM described
    WHERE lower(column_name) NOT IN ('file_month', 'delivered_at')
),
filled AS (
    SELECT 'yellow' AS service, lower(name) AS field_name, value AS delivered_values
    FROM (UNPIVOT (SELECT count(IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
                   FROM yellow_updates) ON COLUMNS(*))
    UNION ALL
    SELECT 'green', lower(name), value
    FROM (UNPIVOT (SELECT count(IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
                   FROM green_updates) ON COLUMNS(*))
)
SELECT service, field_name, a.kind AS declared_type, b.kind AS delivered_type,
       a.position AS declared_position, b.position AS delivered_position,
       CASE WHEN b.kind IS NULL THEN 'missing' WHEN a.kind IS NULL THEN 'added' WHEN a.kind != b.kind THEN 'retyped'
            WHEN a.position != b.position THEN 'moved' ELSE 'same' END AS status,
       delivered_values
FROM (FROM fields WHERE side = 'declared') a
FULL JOIN (FROM fields WHERE side = 'delivered') b USING (service, field_name)
LEFT JOIN filled USING (service, field_name)
