"""Models trained on warehouse data for suggestions, forecasting, segmentation and matching."""
