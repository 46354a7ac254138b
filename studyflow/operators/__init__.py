"""DataFrame operators: sequencing, staging, transform and warehouse load."""
