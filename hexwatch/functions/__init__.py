"""Column-level building blocks: hexagon grid, distance and local time."""
