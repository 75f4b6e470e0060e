"""Statistical models on warehouse data: risk scoring, forecasting, segmentation and price estimation."""
