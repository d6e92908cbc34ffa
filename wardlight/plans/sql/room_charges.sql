SELECT department, room_type, count(*) AS stays, sum(stay_days)::BIGINT AS total_nights,
    sum(stay_days::BIGINT * room_daily_charge)::BIGINT AS room_billed,
    sum(visit_cost)::BIGINT AS care_billed
FROM @described_visits
WHERE stay_days >= 0
GROUP BY ALL
