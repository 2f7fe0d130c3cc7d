SELECT ['campaign_channel', 'campaign', 'channel', 'total'][grouping(campaign_id, channel_id) + 1]
           AS "level",
       campaign_id, channel_id,
       coalesce(sum(COLUMNS('leads|s_opened|s_applied|s_approved')), 0)::BIGINT,
       sum(accounts_opened * leads) / nullif(sum(leads), 0) AS lead_to_account_rate,
       sum(cards_opened) / nullif(sum(accounts_opened), 0) AS account_to_card_rate,
       sum(loans_approved) / nullif(sum(loans_applied), 0) AS loan_approval_rate,
       sum(mortgages_approved) / nullif(sum(mortgages_applied), 0) AS mortgage_approval_rate
FROM $funnel_flags
GROUP BY CUBE (campaign_id, channel_id)
HAVING grouping(campaign_id, channel_id) = 3 OR sum(leads) > 0
