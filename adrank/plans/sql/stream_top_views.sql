SELECT * FROM view_lists
