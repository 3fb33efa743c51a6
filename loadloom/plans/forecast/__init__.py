"""Jobs that produce and publish forecasts."""
