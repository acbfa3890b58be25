"""Models trained on the shop's history: segmentation, recommendations, risk scoring and forecasting."""
