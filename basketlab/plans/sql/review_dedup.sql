-- One row per review id; rows sharing an id are exact copies.
SELECT DISTINCT * FROM reviews
