SELECT * FROM viewed
