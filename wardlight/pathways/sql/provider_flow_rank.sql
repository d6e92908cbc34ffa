WITH RECURSIVE providers AS (
    SELECT DISTINCT provider_id FROM fact_visits WHERE provider_id IS NOT NULL
),
edges AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY sender) AS share
    FROM (
        SELECT sender, receiver, count(DISTINCT patient_id) AS weight
        FROM @patient_handovers
        GROUP BY ALL
    )
),
scores (step, provider_id, score) AS (
    SELECT 0, provider_id, 1 / count(*) OVER () FROM providers
    UNION ALL
    SELECT step + 1, provider_id,
        (0.15 + 0.85 * sum(if(sender IS NULL, score, 0)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT DISTINCT sender FROM edges) ON sender = provider_id
    LEFT JOIN (
        SELECT receiver, sum(share * score) AS received
        FROM edges
        JOIN scores ON sender = provider_id
        GROUP BY ALL
    ) ON receiver = provider_id
    WHERE step < 20
)
SELECT provider_id,
    (SELECT coalesce(sum(weight), 0) FROM edges WHERE receiver = provider_id)::BIGINT
        AS incoming_weight,
    score AS flow_score
FROM scores
WHERE step = 20
