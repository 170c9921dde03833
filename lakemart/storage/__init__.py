"""Storage layer: warehouse tables, load watermarks and scratch space."""
