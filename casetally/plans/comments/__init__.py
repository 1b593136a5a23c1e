"""Advisor comment analysis: labelling, the comment report and tag maintenance."""
