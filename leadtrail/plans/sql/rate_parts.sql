-- What every row of the customer list adds to the numerator and denominator of each rate.
SELECT date_id, campaign_id, channel_id,
       unnest(['lead_to_account', 'lead_to_account_gross', 'account_to_card',
               'loan_approval', 'mortgage_approval']) AS metric,
       unnest([accounts_opened * leads, accounts_opened, cards_opened,
               loans_approved, mortgages_approved]) AS above,
       unnest([leads, leads, accounts_opened, loans_applied, mortgages_applied]) AS below
FROM $funnel_flags
