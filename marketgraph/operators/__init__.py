"""DataFrame -> DataFrame building blocks: graph, components, windows and reports."""
