"""Models trained on likes and profiles: recommendations, forecasts, segments and scores."""
