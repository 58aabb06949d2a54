SELECT room_type, count(*) AS event_reviews FROM selected_events GROUP BY room_type
