"""Models trained on the stored quotes: forecasting, risk estimation, clustering and anomaly detection."""
