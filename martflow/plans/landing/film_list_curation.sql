SELECT id, title, streaming FROM listings
