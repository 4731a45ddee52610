SELECT id, full_name FROM persons
