"""Marts: dimension and fact tables that join sources and apply business rules."""
