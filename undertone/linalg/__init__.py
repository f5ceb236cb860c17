"""Distributed sparse matrix products and factorisations. Spark partitions the work and tasks compute with NumPy."""
