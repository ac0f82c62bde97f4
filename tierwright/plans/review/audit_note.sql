WITH closing AS {{default_close}} SELECT * FROM {{review_window_sales}}
