"""DataFrame-to-DataFrame building blocks: history, weather, views, features, models and forecasts."""
