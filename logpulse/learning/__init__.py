"""Traffic analyses based on machine learning rather than fixed rules."""
