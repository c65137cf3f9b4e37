"""Remote-work models: logistic regression and raking to a standard population.

Spark aggregates respondents into one row per factor combination. That table is a sufficient
statistic for both models, and its size is bounded by the code lists, not by the input row count.
"""
