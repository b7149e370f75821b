"""Statistical models that are fitted to the observations on the cluster."""
