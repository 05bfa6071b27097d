"""Analyses of an online shop's customers, catalog, revenue, promotions and baskets.

There are three distinct revenue measures, all before discounts:

* order revenue is an order's ``total_amount``;
* list revenue is a line's quantity times the product's catalog price;
* line revenue is a line's quantity times its own ``unit_price``.

Strings are compared exactly, a null region or category forms its own group, and sums ignore nulls.
"""
