"""Statistical models that support the scheme: prediction, fair comparison and outlier detection."""
