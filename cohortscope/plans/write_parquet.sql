-- People after a Parquet round trip.
SELECT id, user_name AS name FROM staff
