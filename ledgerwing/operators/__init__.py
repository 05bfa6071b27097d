"""Skew-resistant relational operators that Spark does not provide."""
