SELECT * FROM any_shown
