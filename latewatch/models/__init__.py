"""Models for customer location, delay attribution and predictions for new orders."""
