"""Market reports on the price premium near stores and on prices by ZIP code."""
