-- Each distinct listed customer with the channel and date of the first lead and all stage dates.
SELECT listed.*, channel, event_date AS lead_date, dates.* EXCLUDE (customer_id)
FROM $distinct_customers AS listed
LEFT JOIN $first_lead_events USING (customer_id)
LEFT JOIN $stage_dates AS dates USING (customer_id)
