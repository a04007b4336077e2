"""Reports and audits over the edit tables and the landed feed."""
