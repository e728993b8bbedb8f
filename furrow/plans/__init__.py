"""Jobs of the pipeline: silver conforming, address repair, enrichment, reports, marts and landing-file tables."""
