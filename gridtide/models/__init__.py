"""Models fitted to the hourly data: price curves, day types, a classifier and an imputer."""
