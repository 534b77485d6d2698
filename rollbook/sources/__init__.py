"""I/O for raw tables, CSV folders, incoming files, persisted tables and scratch space."""
