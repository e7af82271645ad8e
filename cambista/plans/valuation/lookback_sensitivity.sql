-- uses: usable_archive, archived_rates
WITH aged AS (
    SELECT amount_ars, epoch_us(event_time) - epoch_us(quote_time) AS age
    FROM usable_archive ASOF LEFT JOIN archived_rates ON event_time >= quote_time
    WHERE event_time IS NOT NULL
), judged AS (
    SELECT max_age_minutes, amount_ars,
           (age <= max_age_minutes * 60000000::BIGINT) IS TRUE AS covered
    FROM (SELECT unnest([1, 5, 15, 60, 240, 1440]) AS max_age_minutes) LEFT JOIN aged ON true
)
SELECT max_age_minutes, count(amount_ars) AS n_donations, count(*) FILTER (covered) AS n_covered,
       coalesce(sum(amount_ars) FILTER (covered), 0) AS covered_ars,
       coalesce(sum(amount_ars) FILTER (NOT covered), 0) AS uncovered_ars
FROM judged
GROUP BY ALL
