"""Daily airport time series and the hub capacity forecast."""
