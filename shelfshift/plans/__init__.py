"""Generate, repair, evolve, price, evaluate and book transfer plans."""
