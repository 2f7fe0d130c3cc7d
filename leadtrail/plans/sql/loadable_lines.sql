-- The sound data lines of files with the right header.
SELECT feed, file_name, fields FROM $delivered_lines WHERE header_ok AND is_data AND fault IS NULL
