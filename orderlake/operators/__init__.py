"""Table-level operators: staging, marts, KPIs, checks, maintenance and generators."""
