SELECT row_number() OVER (ORDER BY line_no) AS visit_id, * EXCLUDE (delivery_id, line_no)
FROM @clean_visits
WHERE delivery_id = @last_sound_delivery
