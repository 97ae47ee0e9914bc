"""Prediction and clustering models trained on warehouse data with Spark ML.

Supervised models are trained on data before a cutoff date and applied to all data after it, so
their predictions can be backtested against actual outcomes.
"""
