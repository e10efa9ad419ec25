"""Models trained on historical data: prediction, imputation, clustering and anomaly detection."""
