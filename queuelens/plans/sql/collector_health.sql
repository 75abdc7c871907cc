WITH deliveries AS (
    SELECT response_id, count(*) AS copies, max(epoch_us(landed_at) - epoch_us(polled_at)) / 1e6 AS delay
    FROM api_responses
    GROUP BY ALL
)
SELECT repository, branch, (polled_at - INTERVAL 8 HOUR)::DATE AS date_pst, count(*) AS fetches,
       count(*) FILTER (NOT good) AS failed_fetches, sum(copies - 1)::BIGINT AS repeated_deliveries,
       count(*) FILTER (delay > 1800) AS late_fetches, max(delay) / 60 AS max_delay_minutes,
       max(polled_at) FILTER (good) AS last_good_at
FROM $fetches JOIN deliveries USING (response_id)
GROUP BY ALL
