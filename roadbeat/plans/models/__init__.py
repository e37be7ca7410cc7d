"""Site traffic models: clustering, similarity, forecasting, imputation and change detection."""
