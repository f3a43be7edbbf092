"""Reusable DataFrame operators designed to handle key skew."""
