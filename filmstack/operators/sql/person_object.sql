SELECT id, {'id': id, 'name': full_name} AS person FROM persons
