"""Statistical models for scoring, segmentation, forecasting and causal inference."""
