"""Jobs that apply operators to stored tables.

`table_update`, `configured`, `revert` and `protected_table` work on any table. The subpackages contain the
jobs for the staff, payroll and secrets datasets; their ``(spark, data_dir)`` entry points run on a directory of
Parquet tables and modify only working copies.
"""
