"""Spark jobs, grouped by subject.

Each module has plain DataFrame transformations that implement the business rules, and job functions taking
``(spark, source_dir)`` that read the tables, apply the rules, write any outputs and return the result.
Each ``<subject>_sql`` module has equivalent DuckDB SQL; the tests compare each job with its reference query.
"""
