"""Operators for preparing language-model training text on Spark.

Every operator takes DataFrames and column names and returns a DataFrame; the
``*_report`` functions next to them apply an operator to a folder of tables.
Text columns may hold nulls, which count as empty texts, and tables may carry
any further columns.
"""
