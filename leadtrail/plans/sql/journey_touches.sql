-- Touches up to the conversion, or all of them for customers who never convert.
SELECT *, account_opened_ts IS NOT NULL AS converted
FROM raw_marketing_events LEFT JOIN $conversions USING (customer_id)
WHERE event_type IN ('impression', 'click', 'lead')
  AND (account_opened_ts IS NULL OR event_ts <= account_opened_ts)
