WITH copies AS (
    SELECT delivery_id, date_trunc('month', date_of_visit)::DATE AS visit_month,
        struct_pack(*COLUMNS(* EXCLUDE (delivery_id, line_no))) AS visit, count(*) AS copies
    FROM @clean_visits
    GROUP BY ALL
),
steps AS (
    SELECT delivery_id, lag(delivery_id) OVER (ORDER BY delivery_id) AS earlier_id
    FROM (SELECT DISTINCT delivery_id FROM visit_lines)
),
earlier AS (
    SELECT steps.delivery_id, visit_month, visit, copies
    FROM copies
    JOIN steps ON copies.delivery_id = earlier_id
),
compared AS (
    SELECT coalesce(b.delivery_id, a.delivery_id) AS delivery_id,
        coalesce(b.visit_month, a.visit_month) AS visit_month,
        coalesce(a.copies, 0) AS had, coalesce(b.copies, 0) AS has
    FROM earlier AS a
    FULL JOIN copies AS b ON a.delivery_id = b.delivery_id AND a.visit IS NOT DISTINCT FROM b.visit
)
SELECT delivery_id, visit_month,
    sum(least(had, has))::BIGINT AS kept_visits,
    sum(has - least(had, has))::BIGINT AS added_visits,
    sum(had - least(had, has))::BIGINT AS removed_visits
FROM compared
GROUP BY ALL
