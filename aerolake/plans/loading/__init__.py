"""Jobs that ingest, clean, model and correct the warehouse tables."""
