SELECT "attribute", attribute_value, count(*) AS customers,
       sum(COLUMNS('leads|s_opened|s_applied|s_approved'))::BIGINT,
       sum(accounts_opened * leads) / nullif(sum(leads), 0) AS lead_to_account_rate,
       sum(cards_opened) / nullif(sum(accounts_opened), 0) AS account_to_card_rate,
       sum(loans_approved) / nullif(sum(loans_applied), 0) AS loan_approval_rate,
       sum(mortgages_approved) / nullif(sum(mortgages_applied), 0) AS mortgage_approval_rate
FROM (
    SELECT *, unnest(['segment', 'age_band', 'residency']) AS "attribute",
           unnest([segment, age_band, residency]) AS attribute_value
    FROM $funnel_flags
)
GROUP BY ALL
