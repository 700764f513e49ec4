"""DataFrame-to-DataFrame transformations over the warehouse tables."""
