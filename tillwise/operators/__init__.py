"""DataFrame operators: line items, reports, features, segments and rules."""
