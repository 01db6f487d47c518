"""Forecasting and clustering models built on the analyses. All take cleansed transactions with ``total_amount``."""
