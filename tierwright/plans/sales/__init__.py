"""Reports on sales and purchases."""
