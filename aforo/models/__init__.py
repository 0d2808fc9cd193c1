"""Statistical models of water consumption, fitted from sums aggregated in one or two Spark passes."""
