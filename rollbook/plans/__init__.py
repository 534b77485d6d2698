"""Domain logic, implemented as pure DataFrame transformations."""
