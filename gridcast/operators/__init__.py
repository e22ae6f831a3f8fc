"""DataFrame -> DataFrame operators for the forecasting pipeline."""
