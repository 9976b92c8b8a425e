-- Target table (lowest manifest position) and contract (file stem) of each landed path.
WITH entries AS (
    SELECT csv_path, arg_min(dataset, position) AS dataset, arg_min("table", position) AS "table"
    FROM file_mappings
    GROUP BY csv_path
), paths AS (
    SELECT DISTINCT file_path FROM landed_lines
), keyed AS (
    SELECT p.file_path,
           CASE
               WHEN p.file_path IN (SELECT csv_path FROM entries) THEN p.file_path
               WHEN regexp_full_match(p.file_path, 'data/[^/]+/[^/]+')
                   THEN 'data/' || split_part(p.file_path, '/', 3)
           END AS route_key,
           replace(split_part(p.file_path, '/', -1), '.csv', '') AS stem
    FROM paths AS p
)
SELECT k.file_path, e.dataset, e."table", e.csv_path IS NOT NULL AS mapped, k.stem,
       CASE WHEN k.stem IN (SELECT contract FROM field_contracts) THEN k.stem END AS contract
FROM keyed AS k
LEFT JOIN entries AS e ON e.csv_path = k.route_key
