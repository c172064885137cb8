"""Business rules for customer records and analyses of bronze customer data."""
