"""Data sources: feed definitions, raw folders, weekly exports and club files."""
