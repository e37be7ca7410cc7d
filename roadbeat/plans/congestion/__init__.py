"""Site and district congestion analysis: speed distributions and slowdowns."""
