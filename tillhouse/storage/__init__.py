"""Storage layers: the date-partitioned data lake, the warehouse and relational databases."""
