"""Organisation analyses: reporting lines, teams and coaching."""
