-- Every archived CSV line with its unquoted fields, its first fault and its file's header verdict.
WITH feeds AS (
    SELECT *, 'customer' AS feed, 'customer_id,created_date,age_band,residency,segment' AS expected,
           5 AS width, 5 AS needed
    FROM customer_csv_lines
    UNION ALL
    SELECT *, 'marketing', 'event_ts,customer_id,campaign_id,source,channel,device,event_type,cost',
           8, 7
    FROM marketing_csv_lines
    UNION ALL
    SELECT *, 'product', 'event_ts,customer_id,product_family,event_type,amount', 5, 4
    FROM product_csv_lines
), cut AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS body,
           regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS pieces
    FROM feeds
), unquoted AS (
    SELECT *, [CASE WHEN piece LIKE '"%"' THEN replace(piece[2:-2], '""', '"') ELSE piece END
               FOR piece IN pieces] AS fields
    FROM cut
)
SELECT feed, file_name, line_no, body, fields, line_no > 1 AND body <> '' AS is_data,
       bool_or(line_no = 1 AND body = expected) OVER (PARTITION BY feed, file_name) AS header_ok,
       CASE
           WHEN NOT is_data THEN NULL
           WHEN len(fields) <> width
             OR NOT regexp_full_match(body || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*')
               THEN 'wrong_field_count'
           WHEN list_contains(fields[:needed], '') THEN 'missing_required'
           WHEN feed = 'customer' AND (
               fields[2] NOT SIMILAR TO '\d{4}-\d\d-\d\d'
               OR try_cast(fields[2] AS DATE)::VARCHAR IS DISTINCT FROM fields[2]
           ) THEN 'bad_value'
           WHEN feed <> 'customer' AND (
               fields[1] NOT SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               OR try_cast(fields[1] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM fields[1]
               OR fields[width] NOT SIMILAR TO '(-?\d{1,29}(\.\d{1,9})?)?'
           ) THEN 'bad_value'
       END AS fault
FROM unquoted
