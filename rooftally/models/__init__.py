"""Statistical models for imputing missing estimates, comparing tracts and forecasting."""
