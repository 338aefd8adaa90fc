"""Data quality checks for the stored quotes and the loads that produced them."""
