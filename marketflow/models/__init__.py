"""NumPy model routines that tasks run on bounded blocks of rows. Spark handles partitioning and aggregation."""

# Lookback window length (in rows) and feature columns for the next-close forecasting models.
WINDOW_STEPS = 30
CHANNELS = ("close_price", "ma30", "ma90")
