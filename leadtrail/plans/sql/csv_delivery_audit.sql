SELECT feed, file_name, header_ok, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (fault = 'wrong_field_count') AS wrong_field_count,
       count(*) FILTER (fault = 'missing_required') AS missing_required,
       count(*) FILTER (fault = 'bad_value') AS bad_value,
       header_ok AND count(fault) = 0 AS accepted
FROM $delivered_lines
GROUP BY feed, file_name, header_ok
