-- People after a JSON round trip.
SELECT id, user_name AS name FROM staff
