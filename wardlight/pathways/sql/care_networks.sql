WITH RECURSIVE links AS (
    SELECT a, b
    FROM (
        SELECT patient_id, unnest([sender, receiver]) AS a, unnest([receiver, sender]) AS b
        FROM @patient_handovers
    )
    GROUP BY ALL
    HAVING count(DISTINCT patient_id) >= 5
),
reachable (provider_id, origin) AS (
    SELECT provider_id, provider_id FROM fact_visits WHERE provider_id IS NOT NULL
    UNION
    SELECT b, origin FROM reachable JOIN links ON a = provider_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT provider_id, min(origin) AS network_id FROM reachable GROUP BY ALL)
