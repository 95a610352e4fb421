"""Models trained on warehouse data: segmentation, customer predictions, forecasts, categories and recommendations."""
