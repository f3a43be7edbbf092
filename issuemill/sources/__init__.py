"""I/O for the tracker's paginated API, landing files, bronze and warehouse tables."""
