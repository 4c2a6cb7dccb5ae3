"""Prediction and segmentation models, each trained on historical data and evaluated on a later period."""
