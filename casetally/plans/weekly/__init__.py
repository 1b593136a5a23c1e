"""The weekly review of the regional team."""
