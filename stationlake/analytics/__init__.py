"""Time-series analyses of the readings: climate, rain, temperature and forecast skill."""
