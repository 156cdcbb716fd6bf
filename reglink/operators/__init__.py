"""DataFrame operators: staging, linkage, components, caps and quality checks."""
