"""Road network analyses on the graph of reporting cells that share a side or corner."""
