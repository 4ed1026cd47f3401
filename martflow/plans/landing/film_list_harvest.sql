SELECT id, nullif(title, '') AS title, streaming FROM harvested_list
