"""Reports on the feeds and how the zone joins affect them."""
