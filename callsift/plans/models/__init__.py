"""Modelling jobs on traffic and logs: scoring, segmentation, forecasting and pattern mining."""
