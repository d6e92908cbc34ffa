"""Business definitions as Spark SQL expressions.

Expressions are strings rather than ``Column`` objects so that DataFrame code and persistent views
share one definition of every measure, band and conversion.
"""
