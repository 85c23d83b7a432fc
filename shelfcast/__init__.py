"""Demand forecasting for perishable goods on Spark, from raw point-of-sale records to order recommendations."""

__version__ = "0.1.0"
