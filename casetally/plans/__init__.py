"""Reports and analyses, grouped by subject area.

Each subpackage contains DataFrame transformations, and its ``queries`` module binds them to a
directory of warehouse tables as functions of ``(spark, tables_dir)``.
"""
