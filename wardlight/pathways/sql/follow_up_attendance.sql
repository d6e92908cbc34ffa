WITH bookings AS (
    SELECT provider_id, follow_up_date + 7 >= DATE '2026-01-01' AS is_recent,
        EXISTS (
            SELECT 1
            FROM (SELECT DISTINCT patient_id, date_of_visit FROM fact_visits) AS later
            WHERE later.patient_id = booking.patient_id
                AND later.date_of_visit > booking.date_of_visit
                AND abs(later.date_of_visit - booking.follow_up_date) <= 7
        ) AS is_kept
    FROM fact_visits AS booking
    WHERE patient_id IS NOT NULL AND follow_up_date > date_of_visit
)
SELECT provider_id, count(*) AS bookings,
    count(*) FILTER (is_kept) AS kept_bookings,
    count(*) FILTER (NOT is_kept AND NOT is_recent) AS missed_bookings,
    count(*) FILTER (NOT is_kept AND is_recent) AS open_bookings
FROM bookings
GROUP BY ALL
