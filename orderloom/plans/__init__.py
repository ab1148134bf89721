"""Marketplace reports.

Each report has two entry points: a DataFrame transformation, which jobs apply to exports, and a function taking
``(spark, raw_dir)``, which builds the query plan directly from the required raw tables. The ``sql`` directory
contains an equivalent SQL query for each exact report, and the tests compare the two.
"""
