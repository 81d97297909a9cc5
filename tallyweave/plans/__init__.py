"""Query plan building blocks for distributing large or skewed workloads across the cluster."""
