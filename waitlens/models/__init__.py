"""Statistical models of wait times: forecasts, a crowd index and ride clusters."""
