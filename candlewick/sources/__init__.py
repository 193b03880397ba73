"""Where data comes from and goes: landing tables and landed JSON, the Parquet lake and
staging snapshots, and relational databases."""
