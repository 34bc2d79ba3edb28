"""DataFrame operators: filters, region assignment, counts, ranking, cases."""
