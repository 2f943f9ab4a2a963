"""Predictive models for orders, reviews and clicks, built from DataFrame features and Spark ML estimators.

Models that take a cutoff train only on data available before it and return the actual outcome alongside each
prediction, so the output can also be used as a backtest.
"""
