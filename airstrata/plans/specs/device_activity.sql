-- What each device landed per arrival day, before any cleaning.
SELECT
    device,
    received,
    count(*) AS landed,
    count(DISTINCT `timestamp`) AS distinct_times,
    max(CO2_level) AS max_co2_level
FROM TEMP
WHERE device IS NOT NULL
GROUP BY device, received
