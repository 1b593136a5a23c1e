"""Team drop folders: inventory, change tracking and per-team reports."""
