"""DataFrame-to-DataFrame operators: typing, rollups, dimensions, serving, quality."""
