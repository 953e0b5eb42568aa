"""Writers of the raw, clean and derived zones and of the warehouse tables."""
