"""End-to-end jobs. Each takes a SparkSession and an input folder, and returns a DataFrame.

Thresholds and word lists are keyword arguments. Jobs that write tables take ``output``, a folder
that must not already contain them; it defaults to a new folder in the shared workspace. Pass
``Inputs`` instead of the input folder to select a subset of works or read books from another path.

Each module has a companion ``_sql`` module with reference queries in plain DuckDB SQL, written for
clarity rather than performance. The tests compare job results against these queries.
"""
