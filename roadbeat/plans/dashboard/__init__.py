"""Dashboard tables that compare districts, sites and map areas over time."""
