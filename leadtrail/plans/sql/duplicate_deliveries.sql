WITH loaded AS (
    SELECT feed, file_name,
           if(feed = 'customer', fields[-1], try_cast(fields[-1] AS DECIMAL(38, 9))::VARCHAR) AS last,
           list_append(fields[:-2], last) AS record
    FROM $loadable_lines
), files AS (
    SELECT feed, file_name, count(*) AS data_lines, list(record ORDER BY record) AS contents
    FROM loaded GROUP BY ALL
)
SELECT feed, file_name, min(file_name) OVER (PARTITION BY feed, contents) AS original_file,
       data_lines
FROM files
QUALIFY file_name <> original_file
