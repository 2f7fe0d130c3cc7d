WITH durations AS (
    UNPIVOT (
        SELECT account_opened - lead_date AS lead_to_account,
               card_opened - account_opened AS account_to_card,
               loan_applied - account_opened AS account_to_loan,
               mortgage_applied - account_opened AS account_to_mortgage,
               loan_approved - loan_applied AS loan_decision,
               mortgage_approved - mortgage_applied AS mortgage_decision
        FROM $listed_journeys
    ) ON COLUMNS(*) INTO NAME step VALUE took
), gathered AS (
    SELECT step, count(*) FILTER (took >= 0) AS customers, count(*) FILTER (took < 0) AS reversed,
           list(took ORDER BY took) FILTER (took >= 0) AS ascending
    FROM unnest(['lead_to_account', 'account_to_card', 'account_to_loan', 'account_to_mortgage',
                 'loan_decision', 'mortgage_decision']) AS steps (step)
    LEFT JOIN durations USING (step)
    GROUP BY step
)
SELECT step, customers, reversed, list_avg(ascending) AS mean_days,
       ascending[(customers + 1) // 2] AS median_days,
       ascending[(customers * 9 + 9) // 10] AS p90_days
FROM gathered
