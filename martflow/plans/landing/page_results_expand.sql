SELECT * FROM page_results
