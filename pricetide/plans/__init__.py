"""Fetch plans: the coins and time ranges to request from the price service."""
