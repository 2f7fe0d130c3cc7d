WITH players (source, flag) AS (
    VALUES ('google', 1), ('meta', 2), ('email', 4), ('seo', 8), ('branch_referral', 16)
), people AS (
    SELECT customer_id, converted, bit_or(flag) AS seen
    FROM $journey_touches JOIN players USING (source) GROUP BY ALL
), game AS (
    SELECT members, coalesce(avg(converted::INT), 0) AS worth
    FROM range(32) AS coalitions (members) LEFT JOIN people ON seen & members = seen
    GROUP BY members
)
SELECT source,
       (SELECT count(*) FROM people WHERE seen & flag > 0) AS customers,
       (SELECT count(*) FROM people WHERE seen & flag > 0 AND converted) AS conversions,
       sum((joined.worth - alone.worth) * factorial(bit_count(alone.members)::INT)
           * factorial(4 - bit_count(alone.members)::INT) / 120) AS shapley_value
FROM players
JOIN game AS alone ON alone.members & flag = 0
JOIN game AS joined ON joined.members = alone.members + flag
GROUP BY source, flag
