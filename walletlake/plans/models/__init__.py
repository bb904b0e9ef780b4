"""Models trained on cleaned transactions: risk scores, segments and forecasts."""
