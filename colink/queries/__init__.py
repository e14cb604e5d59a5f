"""Predefined queries over a directory of standard tables, each a function of ``(spark, data_dir)``.

Each query selects its input tables and parameters and delegates to the rest of the library. All
writes go to scratch space. Where a result can be expressed in SQL, a ``..._SQL`` constant next to
the query gives a simple reference implementation in DuckDB SQL, which the tests compare it against.
"""
