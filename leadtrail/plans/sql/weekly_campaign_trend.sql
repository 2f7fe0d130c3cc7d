WITH weeks AS (
    SELECT campaign_id, event_date - dayofweek(event_date)::INT AS week_start,
           count(*) FILTER (event_type = 'impression') AS impressions,
           count(*) FILTER (event_type = 'click') AS clicks,
           count(*) FILTER (event_type = 'lead') AS leads,
           coalesce(sum(cost), 0) AS cost
    FROM $dated_marketing GROUP BY ALL
), compared AS (
    SELECT this.*,
           coalesce(sum(past.leads) FILTER (past.week_start = this.week_start - 7), 0)::BIGINT
               AS previous_leads,
           sum(past.leads) FILTER (past.week_start >= this.week_start - 21)::BIGINT
               AS leads_4_weeks,
           sum(past.cost) AS cost_to_date
    FROM weeks AS this
    JOIN weeks AS past ON past.campaign_id = this.campaign_id AND past.week_start <= this.week_start
    GROUP BY ALL
)
SELECT * EXCLUDE (leads_4_weeks, cost_to_date),
       (leads - previous_leads) / nullif(previous_leads, 0) AS lead_growth,
       leads_4_weeks, cost_to_date
FROM compared
