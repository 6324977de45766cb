"""Reports and models over the shop's orders, items, products and categories."""
