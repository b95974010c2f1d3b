WITH old AS (
    SELECT
        lower(column_name) AS column_name,
        column_name AS old_name,
        CASE column_type
            WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type)
        END AS old_type,
        n AS old_values
    FROM (DESCRIBE yellow_trips)
    JOIN (FROM (SELECT count(COLUMNS(*)) FROM yellow_trips) UNPIVOT (n FOR column_name IN (COLUMNS(*))))
        USING (column_name)
),
new AS (
    SELECT
        lower(column_name) AS column_name,
        column_name AS new_name,
        CASE column_type
            WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type)
        END AS new_type,
        n AS new_values
    FROM (DESCRIBE yellow_trips_next)
    JOIN (FROM (SELECT count(COLUMNS(*)) FROM yellow_trips_next) UNPIVOT (n FOR column_name IN (COLUMNS(*))))
        USING (column_name)
)
SELECT *, CASE
    WHEN old_name IS NULL THEN 'added'
    WHEN new_name IS NULL THEN 'dropped'
    WHEN old_type <> new_type THEN 'retyped'
    WHEN old_name <> new_name THEN 'respelled'
    ELSE 'none'
END AS change
FROM old FULL JOIN new USING (column_name)
