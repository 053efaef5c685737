"""Data quality audits of load requests and deliveries, to run before relying on the indicators."""
