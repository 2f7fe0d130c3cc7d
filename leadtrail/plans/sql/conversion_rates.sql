SELECT cohort, metric, sum(above)::BIGINT AS numerator, sum(below)::BIGINT AS denominator,
       sum(above) / nullif(sum(below), 0) AS rate
FROM (
    SELECT unnest(['all', coalesce(date_id[:6], 'no_lead')]) AS cohort, metric, above, below
    FROM $rate_parts
    UNION ALL
    SELECT 'all', unnest(['lead_to_account', 'lead_to_account_gross', 'account_to_card',
                          'loan_approval', 'mortgage_approval']), 0, 0
)
GROUP BY ALL
