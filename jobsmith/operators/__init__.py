"""DataFrame -> DataFrame stages: decode, curate, merge, pages, reports and models."""
