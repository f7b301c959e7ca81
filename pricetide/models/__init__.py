"""Models trained on price data. Feature engineering, training and scoring run on the cluster."""
