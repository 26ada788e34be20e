-- One row per check-in event; rows sharing an id are exact copies.
SELECT DISTINCT * FROM checkins
