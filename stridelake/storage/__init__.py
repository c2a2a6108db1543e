"""Table storage: folders under a lake root and their catalog entries."""
