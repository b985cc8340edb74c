"""Reports on site traffic, organic search and website leads."""
