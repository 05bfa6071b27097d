"""Statistical and machine learning models for customers, revenue, promotions and flight times.

Predictive models train only on rows before a cutoff date. Their output includes the actual
outcomes from the holdout period so that predictions can be evaluated.
"""
