"""Data quality audits of deliveries and the warehouse. They report problems and never repair or drop rows."""
