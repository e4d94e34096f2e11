"""Analytics beyond the standard reports: rankings, gaps, trends and model-based estimates."""
