"""Price models: imputation of unparseable prices, forecasts, comparable station price levels and price zones."""
