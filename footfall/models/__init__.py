"""Models built on log data: bot scoring, behavioural segmentation, anomaly detection and forecasting."""
