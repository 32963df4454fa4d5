"""DataFrame -> DataFrame operators: projections, classification, attribution, reports."""
