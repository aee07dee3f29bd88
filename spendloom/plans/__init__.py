"""Jobs that compose operators into pipelines, share intermediate results and maintain warehouse tables."""
