"""Profile raw data before cleaning: missing values, distributions and delivery errors."""
