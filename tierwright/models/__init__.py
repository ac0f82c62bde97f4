"""Scoring, forecasting and recommendation models trained with Spark MLlib."""
