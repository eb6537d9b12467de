"""Machine learning jobs. All predictions are out-of-sample to prevent target leakage."""
