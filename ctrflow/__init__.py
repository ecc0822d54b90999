"""Click-through rate analytics for ad impression and click streams on Spark."""
