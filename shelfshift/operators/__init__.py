"""DataFrame-to-DataFrame operators on sales, stock, routes and transfer networks."""
