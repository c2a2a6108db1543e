"""A consent-aware data lake for wearable-sensor feeds, built on Spark.

Customer records, phone accelerometer readings and step-trainer readings move through landing,
trusted and curated zones to produce a table of paired readings for machine learning.
"""
