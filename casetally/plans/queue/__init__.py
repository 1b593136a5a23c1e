"""Waiting times in the review queues."""
