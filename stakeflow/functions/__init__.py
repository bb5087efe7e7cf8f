"""Native column expressions used across the jobs.

Everything here builds ``pyspark.sql.Column`` expressions, so the work stays
inside whole-stage code generation with no Python in the data path.
"""
