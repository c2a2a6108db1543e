"""Readers for the three feeds: raw JSON folders, line archives and declared landing tables."""
