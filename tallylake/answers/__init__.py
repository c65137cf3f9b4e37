"""Business answers: shares, confidence intervals, standardised rates, growth and market scenarios.

The nine answers published as views must be defined in SQL. Each is a function that takes input
relation names and returns a query, which runs unchanged on DataFrames with Silver column names
and, as a view, on the Gold star schema. The other answers use the DataFrame API, either on top of
these queries or independently.
"""
