"""Scoring, forecasting, segmentation and recommendation models, trained and applied on Spark."""
