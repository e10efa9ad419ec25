SELECT * FROM describe_warehouse
