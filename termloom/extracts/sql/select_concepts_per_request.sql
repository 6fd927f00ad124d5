SELECT * FROM request_selection
