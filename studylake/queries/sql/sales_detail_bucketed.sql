SELECT * FROM {sales_detail}
