SELECT * FROM any_clicked
