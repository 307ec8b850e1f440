"""Monthly time series, forecasting and regression."""
