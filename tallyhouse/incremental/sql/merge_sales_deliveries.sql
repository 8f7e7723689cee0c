SELECT * EXCLUDE (replaced_by) FROM delivered_order_lines WHERE replaced_by IS NULL
