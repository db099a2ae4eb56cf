"""Models trained on warehouse data: segmentation, scoring, forecasting and recommendations."""
