"""Retail transformations, as functions that take DataFrames and return a DataFrame.

Throughout this package, `lines` holds raw point-of-sale line items and `fact` is the cleaned sales fact table.
"""
