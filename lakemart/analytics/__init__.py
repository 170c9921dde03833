"""Reports on sales, customers, baskets, campaigns and weather."""
