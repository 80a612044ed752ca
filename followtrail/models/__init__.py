"""Models built from historical data: forecasts, scores, segments and a polling schedule."""
