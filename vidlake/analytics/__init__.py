"""Reports on engagement, tags, audiences, user history and data quality."""
