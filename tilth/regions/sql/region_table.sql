WITH features AS (
    SELECT feature_no, CASE WHEN json_valid(feature) THEN json_extract(feature, '$.properties') END AS properties
    FROM boundaries
),
candidates AS (
    SELECT properties, unnest(json_keys(properties)) AS key,
           generate_subscripts(json_keys(properties), 1) AS position
    FROM (SELECT * FROM features WHERE json_type(properties) = 'OBJECT' ORDER BY feature_no LIMIT 1)
),
chosen AS (
    SELECT key, list_position(['nom', 'name', 'NOM_DEP', 'Nom', 'department', 'DEP_NOM'], key) AS known
    FROM candidates
    WHERE known IS NOT NULL
       OR (json_type(properties, key) = 'VARCHAR' AND length(json_extract_string(properties, key)) > 2)
    ORDER BY known NULLS LAST, position
    LIMIT 1
)
SELECT feature_no, name_field,
       CASE WHEN json_type(properties, name_field) = 'VARCHAR'
            THEN json_extract_string(properties, name_field) END AS name
FROM (SELECT *, (SELECT key FROM chosen) AS name_field FROM features)
