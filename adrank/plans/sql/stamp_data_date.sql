SELECT * REPLACE (date::DATE AS date) FROM delivered
