"""Data sources and sinks: input tables, queues, the warehouse and the cell store."""
