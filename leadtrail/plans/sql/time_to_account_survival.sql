WITH exits AS (
    SELECT 'ch_' || channel AS channel_id,
           coalesce(account_opened, $last_day) - lead_date AS "days",
           account_opened IS NOT NULL AS has_account
    FROM $listed_journeys
), counted AS (
    SELECT channel_id, "days",
           sum(count(*)) OVER (PARTITION BY channel_id ORDER BY "days" DESC)::BIGINT AS at_risk,
           count(*) FILTER (has_account) AS opened, count(*) FILTER (NOT has_account) AS censored
    FROM exits WHERE "days" >= 0 GROUP BY channel_id, "days"
)
SELECT *, product(1 - opened / at_risk) OVER (PARTITION BY channel_id ORDER BY "days") AS survival
FROM counted
