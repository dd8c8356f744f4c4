"""Business reports on revenue, branches, products and customers."""
