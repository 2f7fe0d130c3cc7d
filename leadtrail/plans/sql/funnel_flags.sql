-- Every row of the customer list with its cohort and a 0 or 1 for each funnel count.
SELECT listed.*, lead_date_id AS date_id, first_campaign_id AS campaign_id,
       first_channel_id AS channel_id,
       (lead_date_id IS NOT NULL)::INT AS leads,
       (account_opened IS NOT NULL)::INT AS accounts_opened,
       (card_opened IS NOT NULL)::INT AS cards_opened,
       (loan_applied IS NOT NULL)::INT AS loans_applied,
       (loan_approved IS NOT NULL)::INT AS loans_approved,
       (mortgage_applied IS NOT NULL)::INT AS mortgages_applied,
       (mortgage_approved IS NOT NULL)::INT AS mortgages_approved
FROM raw_customers AS listed
LEFT JOIN $first_touch USING (customer_id)
LEFT JOIN $stage_dates USING (customer_id)
