SELECT customer_id, strftime(COLUMNS(* EXCLUDE (customer_id)), '%Y%m%d') AS "\0_date_id"
FROM $stage_dates
