"""DataFrame -> DataFrame transforms and analyses of placements."""
