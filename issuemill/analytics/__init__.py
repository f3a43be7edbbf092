"""Reports on backlog, resolution, discussions, contributors and the links between issues."""
