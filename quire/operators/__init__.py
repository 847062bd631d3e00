"""DataFrame operators: resolution, consolidation, reviews, citations, browsing, reports."""
