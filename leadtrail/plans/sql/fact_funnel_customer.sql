SELECT listed.customer_id, lead_date_id, stages.* EXCLUDE (customer_id),
       first_campaign_id, first_channel_id
FROM raw_customers AS listed
LEFT JOIN $first_touch USING (customer_id)
LEFT JOIN $product_milestones AS stages USING (customer_id)
