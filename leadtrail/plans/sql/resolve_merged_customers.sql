WITH RECURSIVE links (customer_id, other) AS (
    SELECT unnest([customer_id, merged_into]), unnest([merged_into, customer_id])
    FROM customer_changes WHERE merged_into IS NOT NULL
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT reachable.customer_id, links.other
    FROM reachable JOIN links ON links.customer_id = reachable.other
)
SELECT DISTINCT ON (member.customer_id) member.customer_id,
       min(other) OVER person AS person_id, count(*) OVER person AS id_count,
       first_lead_ts, first_campaign_id, first_channel_id
FROM reachable AS member LEFT JOIN $first_touch AS touch ON touch.customer_id = other
WINDOW person AS (PARTITION BY member.customer_id)
ORDER BY member.customer_id, first_lead_ts NULLS LAST, first_campaign_id, first_channel_id
