SELECT week_start, horizon::BIGINT AS horizon_days, count(*) AS leads,
       count(*) FILTER (account_opened - lead_date BETWEEN 0 AND horizon) AS accounts_opened,
       count(*) FILTER (card_opened - lead_date BETWEEN 0 AND horizon) AS cards_opened,
       count(*) FILTER (loan_approved - lead_date BETWEEN 0 AND horizon) AS loans_approved,
       count(*) FILTER (mortgage_approved - lead_date BETWEEN 0 AND horizon) AS mortgages_approved,
       week_start + 6 + horizon <= $last_day AS complete
FROM (
    SELECT *, lead_date - dayofweek(lead_date)::INT AS week_start,
           unnest([7, 14, 30, 60, 90, 150]) AS horizon
    FROM $listed_journeys WHERE lead_date IS NOT NULL
)
GROUP BY week_start, horizon
