"""DataFrame -> DataFrame building blocks: ranking, aggregates, checks, graphs, sketches."""
