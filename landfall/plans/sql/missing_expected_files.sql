-- Manifest entries (lowest position per csv_path) that no landed path routes to.
WITH entries AS (
    SELECT csv_path, arg_min(dataset, position) AS dataset, arg_min("table", position) AS "table",
           min(position) AS position
    FROM file_mappings
    GROUP BY csv_path
), paths AS (
    SELECT DISTINCT file_path FROM landed_lines
), keys AS (
    SELECT CASE
               WHEN p.file_path IN (SELECT csv_path FROM entries) THEN p.file_path
               WHEN regexp_full_match(p.file_path, 'data/[^/]+/[^/]+')
                   THEN 'data/' || split_part(p.file_path, '/', 3)
           END AS route_key
    FROM paths AS p
)
SELECT e.csv_path, e.dataset, e."table", e.position
FROM entries AS e
WHERE e.csv_path NOT IN (SELECT route_key FROM keys WHERE route_key IS NOT NULL)
