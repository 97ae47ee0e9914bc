"""Reports built on the star schema.

Unless a report states otherwise, revenue is the sum of item prices for delivered orders, excluding
freight and payments, and is attributed to the purchase date.
"""
