"""Data quality reports for the feeds, layers and sensors."""
