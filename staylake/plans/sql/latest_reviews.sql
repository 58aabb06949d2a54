SELECT CAST(row_number() OVER (ORDER BY review_date DESC, room_type, sentiment, review_text) AS INTEGER) AS rank,
       review_date, room_type, sentiment, review_text
FROM selected_reviews
ORDER BY review_date DESC, room_type ASC NULLS LAST, sentiment ASC NULLS LAST, review_text ASC NULLS LAST
LIMIT 10
