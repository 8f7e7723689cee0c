"""DataFrame plans for the warehouse tables: cleaned sources, the star schema and reports."""
