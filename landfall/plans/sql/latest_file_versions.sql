-- Newest generation of each landed path, its number of versions and newest line count.
SELECT file_path,
       MAX(generation) AS generation,
       CAST(COUNT(*) AS BIGINT) AS versions,
       CAST(arg_max(n, generation) AS BIGINT) AS lines
FROM (
    SELECT file_path, generation, COUNT(*) AS n
    FROM landed_lines
    GROUP BY file_path, generation
) AS per_version
GROUP BY file_path
