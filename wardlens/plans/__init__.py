"""Predefined queries and jobs. Each takes a SparkSession and the input data directory.

Queries return a DataFrame. Jobs also write tables to `output_dir` (by default, a new directory
under the session's checkpoint directory) and return a result read back from that output.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL. The tests compare the two.
"""
