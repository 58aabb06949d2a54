SELECT CAST(row_number() OVER (ORDER BY review_date DESC, full_moon_date, room_type, sentiment, review_text)
            AS INTEGER) AS rank,
       review_date, full_moon_date, room_type, sentiment, review_text
FROM selected_events
ORDER BY review_date DESC, full_moon_date, room_type ASC NULLS LAST, sentiment ASC NULLS LAST,
         review_text ASC NULLS LAST
LIMIT 15
