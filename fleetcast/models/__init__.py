"""Model fitting and scoring: boosted trees, per-device time series models and linear regression."""
